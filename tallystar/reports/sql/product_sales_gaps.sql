-- uses: purchases, calendar
WITH selling_days AS (SELECT DISTINCT product_id, sale_date FROM purchases),
fences AS (
    SELECT * FROM selling_days
    UNION ALL
    SELECT product_id, (SELECT min(sale_date) - 1 FROM calendar) FROM products
    UNION ALL
    SELECT product_id, (SELECT max(sale_date) + 1 FROM calendar) FROM products
),
gaps AS (
    SELECT
        product_id,
        sale_date + 1 AS gap_start,
        lead(sale_date) OVER (PARTITION BY product_id ORDER BY sale_date) - sale_date - 1 AS days
    FROM fences
),
longest AS (
    SELECT DISTINCT ON (product_id) * FROM gaps WHERE days > 0 ORDER BY days DESC, gap_start
)
SELECT
    product_id AS id,
    count(sale_date) AS n_selling_days,
    min(sale_date) AS first_sale,
    max(sale_date) AS last_sale,
    coalesce(days, 0)::INT AS longest_gap,
    gap_start
FROM products
LEFT JOIN selling_days USING (product_id)
LEFT JOIN longest USING (product_id)
GROUP BY product_id, days, gap_start
