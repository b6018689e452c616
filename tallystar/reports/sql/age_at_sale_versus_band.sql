-- uses: sales
SELECT
    year,
    age_band,
    CASE
        WHEN age > 60 THEN '>60 ans'
        WHEN age > 45 THEN '46-60 ans'
        WHEN age > 29 THEN '30-45 ans'
        WHEN age IS NOT NULL THEN '<30 ans'
        ELSE 'unknown'
    END AS band_at_sale,
    count(DISTINCT customer_id) AS n_customers,
    count(*) AS n_sales,
    sum(net_amount) AS revenue
FROM sales
GROUP BY ALL
