-- The columns of the five tables of the star.
SELECT table_name, unnest(names) AS column_name
FROM (
    VALUES
        ('dim_customer', ['id', 'sex', 'age_band']),
        ('dim_product', ['id', 'name', 'category', 'subcategory']),
        ('dim_location', ['id', 'country_code', 'country', 'city', 'postal_code']),
        ('dim_date', ['id', 'day_of_year', 'month', 'year', 'quarter', 'week', 'day_name']),
        (
            'fact_sales',
            [
                'customer_id', 'product_id', 'location_id', 'date_id', 'net_amount',
                'quantity', 'unit_price', 'discount_pct', 'age'
            ]
        )
) tables (table_name, names)
