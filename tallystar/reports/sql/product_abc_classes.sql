-- uses: fact_sales
SELECT
    id,
    revenue,
    rank() OVER (ORDER BY revenue DESC) AS rank,
    sum(revenue) OVER (ORDER BY revenue DESC) / sum(revenue) OVER () AS cumulative_share,
    CASE
        WHEN coalesce(sum(revenue) OVER higher, 0) < sum(revenue) OVER () * 0.80 THEN 'A'
        WHEN coalesce(sum(revenue) OVER higher, 0) < sum(revenue) OVER () * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT product_id AS id, sum(net_amount) AS revenue FROM fact_sales GROUP BY ALL)
WHERE revenue > 0
WINDOW higher AS (ORDER BY revenue DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
