-- uses: dim_customer, dim_product, dim_location, dim_date, fact_sales
SELECT 'fact_sales' AS table_name, count(*) AS n_rows, sum(net_amount) AS revenue FROM fact_sales
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_location', count(*), NULL FROM dim_location
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
