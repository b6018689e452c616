-- uses: dimension_cells, star_columns
WITH pairs AS (
    SELECT table_name AS dimension, c.column_name AS child_level, p.column_name AS parent_level
    FROM star_columns c
    JOIN star_columns p USING (table_name)
    WHERE table_name <> 'fact_sales'
        AND child_level <> parent_level
        AND 'id' NOT IN (child_level, parent_level)
),
links AS (
    SELECT dimension, c.level AS child_level, p.level AS parent_level, c.value, count(*) AS n
    FROM dimension_cells c
    JOIN dimension_cells p USING (dimension, id)
    WHERE c.value IS NOT NULL AND p.value IS NOT NULL
    GROUP BY dimension, c.level, p.level, c.value, p.value
),
children AS (
    SELECT * EXCLUDE (n), sum(n) AS n_all, max(n) AS n_usual, count(*) AS n_parents
    FROM links
    GROUP BY ALL
)
SELECT
    dimension,
    child_level,
    parent_level,
    coalesce(sum(n_all), 0)::BIGINT AS n_rows,
    count(value) AS n_children,
    count(*) FILTER (n_parents > 1) AS n_violating,
    coalesce(sum(n_all - n_usual), 0)::BIGINT AS n_rows_to_fix,
    n_violating = 0 AS holds
FROM pairs
LEFT JOIN children USING (dimension, child_level, parent_level)
GROUP BY dimension, child_level, parent_level
