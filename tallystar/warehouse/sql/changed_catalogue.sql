-- uses: dim_product, unpacked_designations
-- The products that are present once each one's latest change has been applied.
SELECT c.product_id AS id, u.name, u.category, u.subcategory, c.change_id AS last_change_id
FROM (
    SELECT DISTINCT ON (product_id) *
    FROM product_changes
    ORDER BY changed_at DESC, change_id DESC
) c
JOIN unpacked_designations u ON c.designation IS NOT DISTINCT FROM u.designation
WHERE c.operation <> 'D'
UNION ALL
SELECT *, NULL FROM dim_product WHERE id NOT IN (SELECT product_id FROM product_changes)
