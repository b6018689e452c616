-- uses: described_sales
SELECT customer_id, sum(quantity * unit_price) AS revenue
FROM described_sales
GROUP BY customer_id
QUALIFY rank() OVER (ORDER BY revenue DESC NULLS FIRST) <= 10
