SELECT customer_id, max(invoice_date) AS last_invoice_date
FROM customers
LEFT JOIN invoices USING (customer_id)
GROUP BY customer_id
