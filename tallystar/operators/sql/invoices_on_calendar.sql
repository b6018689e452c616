-- uses: calendar
SELECT invoice_id, id AS date_id, c.* EXCLUDE (id, sale_date)
FROM invoices
JOIN calendar c ON sale_date = invoice_date
