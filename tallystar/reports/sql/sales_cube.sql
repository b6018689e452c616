-- uses: sales
SELECT
    year, country, category, age_band,
    grouping(year, country, category, age_band)::INT AS grouping_id,
    count(*) AS n_sales,
    count(DISTINCT customer_id) AS n_buyers,
    sum(net_amount) AS revenue,
    avg(net_amount) AS avg_sale
FROM sales
GROUP BY CUBE (year, country, category, age_band)
HAVING count(*) > 0
