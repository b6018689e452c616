-- uses: sales
WITH by_product AS (
    SELECT
        category,
        sum(quantity) FILTER (year = 2009) AS q0,
        sum(quantity) FILTER (year = 2010) AS q1,
        sum(quantity * unit_price) FILTER (year = 2009) AS g0,
        sum(quantity * unit_price) FILTER (year = 2010) AS g1,
        sum(net_amount) FILTER (year = 2009) AS n0,
        sum(net_amount) FILTER (year = 2010) AS n1,
        round(((q1 - q0) * (g0 * 1000)::HUGEINT // q0)::DECIMAL(30, 0) * 0.001, 2) AS volume
    FROM sales
    WHERE year IN (2009, 2010) AND quantity > 0 AND net_amount IS NOT NULL
    GROUP BY category, product_id
)
SELECT
    category,
    coalesce(sum(n0), 0) AS revenue_2009,
    coalesce(sum(volume), 0)::DECIMAL(38, 6) AS volume_effect,
    coalesce(sum(g1 - g0 - volume), 0)::DECIMAL(38, 6) AS price_effect,
    coalesce(sum((n1 - g1) - (n0 - g0)), 0) AS discount_effect,
    coalesce(sum(CASE WHEN n0 IS NULL THEN n1 WHEN n1 IS NULL THEN -n0 END), 0) AS range_effect,
    coalesce(sum(n1), 0) AS revenue_2010
FROM by_product
GROUP BY category
