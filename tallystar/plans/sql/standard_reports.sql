-- uses: revenue_by_product, revenue_category_month, age_band_ranking, top_products_by_quantity
-- The rows of the warehouse's four standard reports.
SELECT report, id, name, category, month, age_band, revenue, total_quantity, rank
FROM (
    SELECT 'revenue_by_product' AS report, * FROM revenue_by_product
    UNION ALL BY NAME
    SELECT 'revenue_category_month' AS report, * FROM revenue_category_month
    UNION ALL BY NAME
    SELECT 'age_band_ranking' AS report, * FROM age_band_ranking
    UNION ALL BY NAME
    SELECT 'top_products_by_quantity' AS report, * FROM top_products_by_quantity
)
