SELECT * FROM invoices JOIN customers USING (customer_id)
