SELECT min(invoice_date) AS first_day, max(invoice_date) AS last_day FROM invoices
