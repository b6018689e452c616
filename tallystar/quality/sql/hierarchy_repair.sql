-- uses: dim_product, dim_location
WITH members (dimension, id, low, middle, top) AS (
    SELECT 'dim_product', id, name, subcategory, category FROM dim_product
    UNION ALL
    SELECT 'dim_location', id, postal_code, city, country FROM dim_location
),
usual_middle AS (
    SELECT DISTINCT ON (dimension, low) dimension, low, middle
    FROM members
    WHERE middle IS NOT NULL
    GROUP BY dimension, low, middle
    ORDER BY count(*) DESC, middle
),
usual_top AS (
    SELECT DISTINCT ON (dimension, middle) dimension, middle, top
    FROM members
    WHERE top IS NOT NULL
    GROUP BY dimension, middle, top
    ORDER BY count(*) DESC, top
)
SELECT
    m.dimension,
    m.id,
    m.low AS low_value,
    if(m.low IS NULL, m.middle, u.middle) AS middle_value,
    if(middle_value IS NULL, m.top, t.top) AS top_value,
    middle_value IS DISTINCT FROM m.middle OR top_value IS DISTINCT FROM m.top AS changed
FROM members m
LEFT JOIN usual_middle u ON u.dimension = m.dimension AND u.low = m.low
LEFT JOIN usual_top t
    ON t.dimension = m.dimension AND t.middle = if(m.low IS NULL, m.middle, u.middle)
