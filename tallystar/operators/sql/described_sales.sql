SELECT *
FROM mart_sales
JOIN mart_time USING (time_id)
JOIN mart_customers USING (customer_id)
JOIN mart_products USING (product_id)
