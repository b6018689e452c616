-- uses: unpacked_designations
WITH events AS (
    SELECT product_id AS id, NULL::TIMESTAMP AS valid_from, 'I' AS operation, designation
    FROM products
    UNION ALL
    SELECT product_id, changed_at, operation, designation
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT
        e.id,
        e.valid_from,
        if(e.operation = 'D', NULL, [u.name, u.category, u.subcategory]) AS state
    FROM events e
    JOIN unpacked_designations u ON e.designation IS NOT DISTINCT FROM u.designation
    WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
    QUALIFY state IS DISTINCT FROM lag(state) OVER in_time
)
SELECT
    id,
    (count(state) OVER in_time)::INT AS version,
    state[1] AS name,
    state[2] AS category,
    state[3] AS subcategory,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
