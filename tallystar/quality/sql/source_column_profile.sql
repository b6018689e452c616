-- Every table is turned into one row per cell. A blank extra row keeps an empty table's columns.
WITH records (table_name, is_real, record) AS (
    SELECT 'customers', true, to_json(t) FROM customers t
    UNION ALL
    SELECT 'customers', false, to_json(t)
    FROM (SELECT min(COLUMNS(*)) FROM customers WHERE false) t
    UNION ALL
    SELECT 'products', true, to_json(t) FROM products t
    UNION ALL
    SELECT 'products', false, to_json(t)
    FROM (SELECT min(COLUMNS(*)) FROM products WHERE false) t
    UNION ALL
    SELECT 'prices', true, to_json(t) FROM prices t
    UNION ALL
    SELECT 'prices', false, to_json(t)
    FROM (SELECT min(COLUMNS(*)) FROM prices WHERE false) t
    UNION ALL
    SELECT 'invoices', true, to_json(t) FROM invoices t
    UNION ALL
    SELECT 'invoices', false, to_json(t)
    FROM (SELECT min(COLUMNS(*)) FROM invoices WHERE false) t
    UNION ALL
    SELECT 'invoice_lines', true, to_json(t) FROM invoice_lines t
    UNION ALL
    SELECT 'invoice_lines', false, to_json(t)
    FROM (SELECT min(COLUMNS(*)) FROM invoice_lines WHERE false) t
    UNION ALL
    SELECT 'mart_sales', true, to_json(t) FROM mart_sales t
    UNION ALL
    SELECT 'mart_sales', false, to_json(t)
    FROM (SELECT min(COLUMNS(*)) FROM mart_sales WHERE false) t
    UNION ALL
    SELECT 'mart_customers', true, to_json(t) FROM mart_customers t
    UNION ALL
    SELECT 'mart_customers', false, to_json(t)
    FROM (SELECT min(COLUMNS(*)) FROM mart_customers WHERE false) t
    UNION ALL
    SELECT 'mart_products', true, to_json(t) FROM mart_products t
    UNION ALL
    SELECT 'mart_products', false, to_json(t)
    FROM (SELECT min(COLUMNS(*)) FROM mart_products WHERE false) t
    UNION ALL
    SELECT 'mart_time', true, to_json(t) FROM mart_time t
    UNION ALL
    SELECT 'mart_time', false, to_json(t)
    FROM (SELECT min(COLUMNS(*)) FROM mart_time WHERE false) t
),
cells AS (
    SELECT table_name, is_real, column_name, record ->> column_name AS value
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
),
typed AS (
    SELECT
        *,
        if(column_name SIMILAR TO '.*_id|quantity|year|unit_price|discount_pct', value, NULL)
            AS number,
        if(column_name SIMILAR TO '.*_date|valid_from|loaded_at', value, NULL) AS day
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_real) AS n_rows,
    n_rows - count(value) AS n_nulls,
    count(DISTINCT value) AS n_distinct,
    min(number::DECIMAL(38, 2)) AS min_number,
    max(number::DECIMAL(38, 2)) AS max_number,
    min(day::DATE) AS min_date,
    max(day::DATE) AS max_date,
    (max(length(value)) FILTER (number IS NULL AND day IS NULL))::INT AS max_length
FROM typed
GROUP BY table_name, column_name
