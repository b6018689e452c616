-- uses: dimension_cells, hierarchy_levels
SELECT dimension, id, level
FROM dimension_cells
JOIN hierarchy_levels USING (dimension, level)
WHERE value IS NULL
