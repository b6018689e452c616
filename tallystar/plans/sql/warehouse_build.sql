-- uses: dimension_cells, star_columns, fact_sales
WITH cells AS (
    SELECT dimension AS table_name, level AS column_name, value FROM dimension_cells
    UNION ALL
    SELECT 'fact_sales', column_name, value
    FROM (SELECT COLUMNS(*)::TEXT FROM fact_sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.table_name) AS n_rows,
    n_rows - count(value) AS n_nulls,
    count(DISTINCT value) AS n_distinct,
    sum(if(column_name IN ('net_amount', 'quantity'), value, NULL)::DECIMAL(38, 6)) AS total
FROM star_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
