-- uses: dim_customer, dim_date, fact_sales
SELECT
    table_name,
    array_to_string([coalesce(part, '') FOR part IN parts], '|') AS key_value,
    count(*) AS n_rows
FROM (
    SELECT 'dim_customer' AS table_name, [id::TEXT] AS parts FROM dim_customer
    UNION ALL
    SELECT 'dim_date', [id] FROM dim_date
    UNION ALL
    SELECT 'invoice_lines', [invoice_id, product_id]::TEXT[] FROM invoice_lines
    UNION ALL
    SELECT 'fact_sales', [customer_id::TEXT, product_id::TEXT, date_id] FROM fact_sales
    UNION ALL
    SELECT 'mart_sales', [customer_id, product_id, time_id]::TEXT[] FROM mart_sales
)
GROUP BY table_name, parts
HAVING count(*) > 1
