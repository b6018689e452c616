-- uses: avg_sale_rollup, avg_sale_cube, ranked_rollup, best_product_per_year
SELECT report, year, region, category, name, avg_revenue, revenue, rank
FROM (
    SELECT 'avg_sale_rollup' AS report, * FROM avg_sale_rollup
    UNION ALL BY NAME
    SELECT 'avg_sale_cube' AS report, * FROM avg_sale_cube
    UNION ALL BY NAME
    SELECT 'ranked_rollup' AS report, * FROM ranked_rollup
    UNION ALL BY NAME
    SELECT 'best_product_per_year' AS report, * FROM best_product_per_year
)
