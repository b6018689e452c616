SELECT table_name, column_name, missing_id, count(*) AS n_rows
FROM (
    SELECT 'invoices', 'customer_id', customer_id
    FROM invoices ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'invoice_lines', 'invoice_id', invoice_id
    FROM invoice_lines ANTI JOIN invoices USING (invoice_id)
    UNION ALL
    SELECT 'invoice_lines', 'product_id', product_id
    FROM invoice_lines ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'invoice_lines', 'price_id', price_id
    FROM invoice_lines ANTI JOIN prices USING (price_id)
    UNION ALL
    SELECT 'mart_sales', 'customer_id', customer_id
    FROM mart_sales ANTI JOIN mart_customers USING (customer_id)
    UNION ALL
    SELECT 'mart_sales', 'product_id', product_id
    FROM mart_sales ANTI JOIN mart_products USING (product_id)
    UNION ALL
    SELECT 'mart_sales', 'time_id', time_id
    FROM mart_sales ANTI JOIN mart_time USING (time_id)
) orphans (table_name, column_name, missing_id)
GROUP BY ALL
