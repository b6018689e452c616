-- uses: unpacked_designations
SELECT p.product_id AS id, u.name, u.category, u.subcategory
FROM products p
JOIN unpacked_designations u ON p.designation IS NOT DISTINCT FROM u.designation
