-- uses: sales, dim_date
WITH paths AS (
    SELECT
        quantity,
        net_amount,
        unnest(['dim_product', 'dim_customer', 'dim_location', 'dim_date']) AS dimension,
        unnest([
            ['category', 'subcategory', 'name', 'id'],
            ['sex', 'age_band', 'id'],
            ['country', 'city', 'postal_code', 'id'],
            ['year', 'quarter', 'month', 'week', 'day_of_year', 'day_name', 'id']
        ]) AS levels,
        unnest([
            [category, subcategory, name, product_id::TEXT],
            [sex, age_band, customer_id::TEXT],
            [country, city, postal_code, location_id::TEXT],
            [d.year, d.quarter, d.month, d.week, d.day_of_year]::TEXT[] || [d.day_name, d.id]
        ]) AS members
    FROM sales
    JOIN dim_date d ON d.id = date_id
)
SELECT
    dimension,
    coalesce(levels[depth], 'all') AS level,
    to_json(members[:depth])::TEXT AS path,
    count(*) AS n_sales,
    sum(quantity)::BIGINT AS total_quantity,
    sum(net_amount) AS revenue
FROM (SELECT *, unnest(generate_series(0, len(levels))) AS depth FROM paths)
GROUP BY ALL
