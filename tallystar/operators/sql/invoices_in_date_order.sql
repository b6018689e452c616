SELECT * FROM invoices ORDER BY invoice_date NULLS LAST, invoice_id
