-- uses: described_sales
SELECT region, customer_id, sum(quantity * unit_price) AS revenue, 1 AS rank
FROM described_sales
GROUP BY region, customer_id
QUALIFY rank() OVER (PARTITION BY region ORDER BY revenue DESC NULLS FIRST) = 1
