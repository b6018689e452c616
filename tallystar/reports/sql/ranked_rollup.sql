-- uses: described_sales
SELECT
    year,
    category,
    name,
    (rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS FIRST))::INT AS rank
FROM (
    SELECT year, category, name, sum(quantity * unit_price) AS revenue
    FROM described_sales
    GROUP BY ROLLUP (year, category, name)
    HAVING count(*) > 0
)
