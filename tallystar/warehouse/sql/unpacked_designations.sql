-- Every designation of the catalogue and its change log, with the three attributes in it.
SELECT
    designation,
    nullif(regexp_extract(designation, '[^.]+'), '') AS name,
    nullif(
        CASE
            WHEN contains(designation, '.') THEN regexp_extract(designation, '^[^.]*\.+([^.]+)', 1)
            ELSE designation
        END,
        ''
    ) AS category,
    nullif(regexp_extract(designation, '^[^.]*\.[^.]*\.+([^.]+)', 1), '') AS subcategory
FROM (SELECT designation FROM products UNION SELECT designation FROM product_changes)
