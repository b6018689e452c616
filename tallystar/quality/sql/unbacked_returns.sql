SELECT customer_id, product_id, min(invoice_date) AS first_day, -min(balance)::BIGINT AS units_short
FROM (
    SELECT
        *,
        sum(quantity) OVER (PARTITION BY customer_id, product_id ORDER BY invoice_date) AS balance
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM invoice_lines)
    JOIN invoices USING (invoice_id)
    JOIN customers USING (customer_id)
    JOIN products USING (product_id)
    WHERE invoice_date IS NOT NULL
)
WHERE balance < 0
GROUP BY customer_id, product_id
