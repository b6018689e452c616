-- uses: purchases, dim_customer, dim_location, dim_product
-- Every fact row with the attributes of all its dimensions.
SELECT
    f.*,
    year(f.sale_date)::INT AS year,
    month(f.sale_date)::INT AS month,
    c.* EXCLUDE (id),
    l.* EXCLUDE (id),
    p.* EXCLUDE (id)
FROM purchases f
JOIN dim_customer c ON c.id = f.customer_id
JOIN dim_location l ON l.id = f.location_id
JOIN dim_product p ON p.id = f.product_id
