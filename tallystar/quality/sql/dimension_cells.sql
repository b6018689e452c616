-- uses: dim_customer, dim_product, dim_location, dim_date
-- Every value of every dimension row, as text.
SELECT 'dim_customer' AS dimension, id::TEXT AS id, unnest([*COLUMNS(*)]) AS value,
    unnest(['id', 'sex', 'age_band']) AS level
FROM (SELECT COLUMNS(*)::TEXT FROM dim_customer)
UNION ALL
SELECT 'dim_product', id, unnest([*COLUMNS(*)]),
    unnest(['id', 'name', 'category', 'subcategory'])
FROM (SELECT COLUMNS(*)::TEXT FROM dim_product)
UNION ALL
SELECT 'dim_location', id, unnest([*COLUMNS(*)]),
    unnest(['id', 'country_code', 'country', 'city', 'postal_code'])
FROM (SELECT COLUMNS(*)::TEXT FROM dim_location)
UNION ALL
SELECT 'dim_date', id, unnest([*COLUMNS(*)]),
    unnest(['id', 'day_of_year', 'month', 'year', 'quarter', 'week', 'day_name'])
FROM (SELECT COLUMNS(*)::TEXT FROM dim_date)
