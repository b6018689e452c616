-- uses: sales, calendar
WITH days AS (
    SELECT country, sale_date, sum(net_amount) AS revenue
    FROM (
        SELECT country, sale_date, net_amount FROM sales
        UNION ALL
        SELECT country, unnest((SELECT list(sale_date) FROM calendar)), 0
        FROM (SELECT DISTINCT country FROM sales)
    )
    GROUP BY ALL
)
SELECT
    *,
    avg(revenue) OVER (PARTITION BY country ORDER BY sale_date ROWS 6 PRECEDING) AS avg_7d,
    avg(revenue) OVER (PARTITION BY country ORDER BY sale_date ROWS 27 PRECEDING) AS avg_28d
FROM days
