SELECT
    invoice_id,
    customer_id,
    invoice_date,
    min(invoice_id) OVER alike AS first_invoice_id,
    count(*) OVER alike AS n_invoices,
    len(content) AS n_lines
FROM invoices
JOIN (
    SELECT invoice_id, list_sort(list(DISTINCT [product_id, quantity, price_id])) AS content
    FROM invoice_lines
    GROUP BY invoice_id
) USING (invoice_id)
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, invoice_date, content)
QUALIFY n_invoices > 1
