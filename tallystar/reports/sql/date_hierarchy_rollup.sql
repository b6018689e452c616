-- uses: fact_sales, dim_date
SELECT
    year, quarter, month, week, day_of_year, day_name, id,
    grouping(year, quarter, month, week, day_of_year, day_name, id)::INT AS grouping_id,
    count(*) AS n_sales,
    sum(quantity)::BIGINT AS total_quantity,
    sum(net_amount) AS revenue
FROM fact_sales
JOIN dim_date ON id = date_id
GROUP BY ROLLUP (year, quarter, month, week, day_of_year, day_name, id)
HAVING count(*) > 0
