-- uses: described_sales
SELECT year, region, category, avg(quantity * unit_price) AS avg_revenue
FROM described_sales
WHERE year IN (2009, 2010)
GROUP BY CUBE (year, region, category)
HAVING count(*) > 0
