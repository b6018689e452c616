SELECT * FROM invoices WHERE invoice_date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31'
