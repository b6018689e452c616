SELECT
    table_name,
    year,
    len(days) AS n_rows,
    days[(n_rows * 50 + 99) // 100] AS p50,
    days[(n_rows * 95 + 99) // 100] AS p95,
    days[(n_rows * 99 + 99) // 100] AS p99,
    days[-1] AS p100
FROM (
    SELECT
        table_name,
        year(invoice_date)::INT AS year,
        list_sort(list((loaded_at::DATE - invoice_date)::INT)) AS days
    FROM (
        SELECT 'invoices' AS table_name, invoice_date, loaded_at FROM invoices
        UNION ALL
        SELECT 'invoice_lines', invoice_date, min(l.loaded_at)
        FROM invoice_lines l
        JOIN invoices USING (invoice_id)
        GROUP BY invoice_id, invoice_date, product_id, quantity, price_id
    )
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
