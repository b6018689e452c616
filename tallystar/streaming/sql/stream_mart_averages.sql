-- uses: described_sales
SELECT
    year,
    region,
    category,
    grouping(year, region, category)::INT AS grouping_id,
    count(*) AS n_sales,
    avg(quantity * unit_price) AS avg_revenue
FROM described_sales
GROUP BY CUBE (year, region, category)
HAVING count(*) > 0
