-- uses: described_sales
SELECT year, category, name, sum(quantity * unit_price) AS revenue
FROM described_sales
GROUP BY year, category, name
QUALIFY rank() OVER (PARTITION BY year, category ORDER BY revenue DESC NULLS FIRST) = 1
