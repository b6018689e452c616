-- uses: sales
WITH members AS (
    SELECT
        3 - bit_count(grouping(category, subcategory, product_id))::INT AS depth,
        category, subcategory, product_id AS id,
        sum(net_amount) AS revenue
    FROM sales
    WHERE net_amount IS NOT NULL
    GROUP BY category, ROLLUP (subcategory, product_id)
)
SELECT
    *,
    revenue / nullif(sum(revenue) OVER siblings, 0) AS share_of_parent,
    revenue / nullif(sum(revenue) OVER (PARTITION BY depth), 0) AS share_of_total,
    (rank() OVER (siblings ORDER BY revenue DESC))::INT AS rank
FROM members
WINDOW siblings AS (PARTITION BY [category, subcategory][:depth - 1])
