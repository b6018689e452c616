-- uses: described_sales
SELECT
    category, name, year,
    grouping(category, name, year)::INT AS grouping_id,
    sum(quantity)::BIGINT AS quantity
FROM described_sales
GROUP BY ROLLUP (category, name, year)
HAVING count(*) > 0
