-- uses: sales
SELECT
    year,
    month,
    category,
    count(*) AS n_sales,
    sum(net_amount) AS revenue,
    nullif(count(*) FILTER (known_at < TIMESTAMP '2011-07-01'), 0) AS previous_n_sales,
    sum(net_amount) FILTER (known_at < TIMESTAMP '2011-07-01') AS previous_revenue,
    CASE
        WHEN previous_n_sales IS NULL THEN 'new'
        WHEN n_sales <> previous_n_sales OR revenue IS DISTINCT FROM previous_revenue
            THEN 'restated'
        ELSE 'unchanged'
    END AS status
FROM sales
GROUP BY year, month, category
