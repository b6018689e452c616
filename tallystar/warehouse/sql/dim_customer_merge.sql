-- uses: customer_bands, dim_customer
SELECT
    c.*,
    e.age_band AS previous_band,
    CASE
        WHEN e.id IS NULL THEN 'inserted'
        WHEN e.age_band <> c.age_band THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM dim_customer c
LEFT JOIN customer_bands e ON e.id = c.id AND e.scope = 'early'
