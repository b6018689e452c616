-- uses: dimension_cells, hierarchy_levels
SELECT
    dimension,
    level,
    position,
    parent_level,
    count(DISTINCT value) AS n_members,
    count(id) - count(value) AS n_nulls
FROM hierarchy_levels
LEFT JOIN dimension_cells USING (dimension, level)
GROUP BY ALL
