-- uses: described_sales
SELECT *, rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS FIRST) AS rank
FROM (
    SELECT year, customer_id, sum(quantity * unit_price) AS revenue
    FROM described_sales
    GROUP BY ALL
)
