-- uses: dimension_cells, hierarchy_levels, validate_hierarchy
SELECT run_tag, id, level, if(value IS NULL, 'null_level', 'many_parents') AS reason
FROM dimension_cells
JOIN hierarchy_levels USING (dimension, level)
WHERE value IS NULL
    OR (dimension, level, value)
        IN (SELECT dimension, child_level, child_value FROM validate_hierarchy)
