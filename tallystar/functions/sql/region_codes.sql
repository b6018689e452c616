SELECT *, left(region, 3) AS region_code FROM mart_customers
