-- uses: sales
SELECT
    country, city, postal_code, location_id AS id,
    grouping(country, city, postal_code, location_id)::INT AS grouping_id,
    count(*) AS n_sales,
    sum(quantity)::BIGINT AS total_quantity,
    sum(net_amount) AS revenue
FROM sales
GROUP BY ROLLUP (country, city, postal_code, location_id)
HAVING count(*) > 0
