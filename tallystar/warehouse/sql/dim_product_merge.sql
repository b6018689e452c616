-- uses: dim_product, changed_catalogue
SELECT
    id,
    a.name,
    a.category,
    a.subcategory,
    CASE
        WHEN b.id IS NULL THEN if(a.id IS NULL, 'ignored', 'inserted')
        WHEN a.id IS NULL THEN 'deleted'
        WHEN (a.name, a.category, a.subcategory)
            IS DISTINCT FROM (b.name, b.category, b.subcategory) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (SELECT product_id AS id FROM products UNION SELECT product_id FROM product_changes)
LEFT JOIN dim_product b USING (id)
LEFT JOIN changed_catalogue a USING (id)
