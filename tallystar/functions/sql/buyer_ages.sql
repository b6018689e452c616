SELECT invoice_id, ((invoice_date - birth_date) * 4 // 1461)::INT AS age
FROM invoices
JOIN customers USING (customer_id)
