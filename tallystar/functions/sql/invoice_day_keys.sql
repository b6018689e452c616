SELECT invoice_id, concat(dayofyear(invoice_date), '-', year(invoice_date)) AS date_id, invoice_date
FROM invoices
