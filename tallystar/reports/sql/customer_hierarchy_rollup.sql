-- uses: sales
SELECT
    sex, age_band, customer_id AS id,
    grouping(sex, age_band, customer_id)::INT AS grouping_id,
    count(*) AS n_sales,
    sum(quantity)::BIGINT AS total_quantity,
    sum(net_amount) AS revenue
FROM sales
GROUP BY ROLLUP (sex, age_band, customer_id)
HAVING count(*) > 0
