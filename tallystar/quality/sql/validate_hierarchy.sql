-- uses: dimension_cells, hierarchy_levels
SELECT
    h.dimension,
    h.level AS child_level,
    h.parent_level,
    c.value AS child_value,
    count(DISTINCT p.value) AS n_parents,
    count(*) AS n_rows
FROM hierarchy_levels h
JOIN dimension_cells c ON c.dimension = h.dimension AND c.level = h.level
JOIN dimension_cells p ON p.dimension = h.dimension AND p.level = h.parent_level AND p.id = c.id
WHERE c.value IS NOT NULL
GROUP BY ALL
HAVING n_parents > 1
