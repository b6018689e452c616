-- uses: basket_members
-- The number of baskets that two products share, in both directions.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both
FROM basket_members a
JOIN basket_members b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id
GROUP BY ALL
