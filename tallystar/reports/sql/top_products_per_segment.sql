-- uses: sales
SELECT
    *,
    (rank() OVER (PARTITION BY year, country, age_band ORDER BY revenue DESC))::INT AS rank
FROM (
    SELECT year, country, age_band, product_id AS id, name, sum(net_amount) AS revenue
    FROM sales
    WHERE net_amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 3
