-- uses: product_links
WITH RECURSIVE nodes AS (
    SELECT product_a AS product_id, count(*) AS n_neighbours, sum(n_both) AS weight
    FROM product_links
    GROUP BY ALL
),
scores AS (
    SELECT 0 AS iteration, product_id, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT
        iteration + 1,
        product_b,
        0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * n_both / weight)
    FROM scores
    JOIN nodes USING (product_id)
    JOIN product_links ON product_a = product_id
    WHERE iteration < 10
    GROUP BY iteration, product_b
)
SELECT product_id, n_neighbours, score
FROM scores
JOIN nodes USING (product_id)
WHERE iteration = 10
