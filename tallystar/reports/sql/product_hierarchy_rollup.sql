-- uses: sales
SELECT
    category, subcategory, name, product_id AS id,
    grouping(category, subcategory, name, product_id)::INT AS grouping_id,
    count(*) AS n_sales,
    sum(quantity)::BIGINT AS total_quantity,
    sum(net_amount) AS revenue
FROM sales
GROUP BY ROLLUP (category, subcategory, name, product_id)
HAVING count(*) > 0
