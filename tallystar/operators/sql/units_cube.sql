-- uses: described_sales
SELECT
    year, region, category,
    grouping(year, region, category)::INT AS grouping_id,
    sum(quantity)::BIGINT AS quantity
FROM described_sales
GROUP BY CUBE (year, region, category)
HAVING count(*) > 0
