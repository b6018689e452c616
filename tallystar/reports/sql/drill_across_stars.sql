-- uses: sales, described_sales
SELECT
    year,
    category,
    count(*) FILTER (star = 'warehouse') AS warehouse_n_sales,
    count(*) FILTER (star = 'mart') AS mart_n_sales,
    sum(quantity * unit_price) FILTER (star = 'warehouse') AS warehouse_gross,
    sum(quantity * unit_price) FILTER (star = 'mart') AS mart_gross,
    coalesce(warehouse_gross, 0) - coalesce(mart_gross, 0) AS difference
FROM (
    SELECT 'warehouse' AS star, year, category, quantity, unit_price FROM sales
    UNION ALL
    SELECT 'mart', year, category, quantity, unit_price FROM described_sales
)
GROUP BY year, category
