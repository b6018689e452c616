-- uses: basket_members, product_links
WITH singles AS (SELECT product_id, count(*) AS n FROM basket_members GROUP BY ALL)
SELECT
    l.*,
    a.n AS n_a,
    b.n AS n_b,
    n_both / a.n AS confidence_a_to_b,
    n_both / b.n AS confidence_b_to_a,
    n_both * (SELECT count(DISTINCT invoice_id) FROM basket_members) / (a.n * b.n) AS lift
FROM product_links l
JOIN singles a ON a.product_id = product_a
JOIN singles b ON b.product_id = product_b
WHERE product_a < product_b AND n_both >= 3
