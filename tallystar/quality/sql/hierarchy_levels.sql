-- The levels of the four hierarchies, child first.
SELECT
    dimension,
    run_tag,
    unnest(levels) AS level,
    generate_subscripts(levels, 1)::INT AS position,
    unnest(levels[2:]) AS parent_level
FROM (
    VALUES
        ('dim_product', 'test dim prod', ['id', 'name', 'subcategory', 'category']),
        ('dim_customer', 'test dim client', ['id', 'age_band', 'sex']),
        ('dim_location', 'test dim lieu', ['id', 'postal_code', 'city', 'country']),
        (
            'dim_date',
            'test dim temps',
            ['id', 'day_name', 'day_of_year', 'week', 'month', 'quarter', 'year']
        )
) chains (dimension, run_tag, levels)
