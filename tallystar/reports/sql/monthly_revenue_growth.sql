-- uses: sales, calendar
WITH grid AS (
    SELECT category, unnest((SELECT list(DISTINCT [year, month]) FROM calendar)) AS period
    FROM (SELECT DISTINCT category FROM sales)
),
months AS (
    SELECT category, year, month, sum(net_amount) AS revenue
    FROM (
        SELECT category, year, month, net_amount FROM sales
        UNION ALL
        SELECT category, period[1], period[2], 0 FROM grid
    )
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY category, year ORDER BY month) AS revenue_ytd,
    (revenue - lag(revenue, 1) OVER w) / nullif(abs(lag(revenue, 1) OVER w), 0) AS month_growth,
    (revenue - lag(revenue, 12) OVER w) / nullif(abs(lag(revenue, 12) OVER w), 0) AS year_growth
FROM months
WINDOW w AS (PARTITION BY category ORDER BY year, month)
