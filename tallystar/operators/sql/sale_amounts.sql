SELECT
    customer_id AS buyer_id,
    product_id,
    quantity AS units,
    quantity * unit_price::DECIMAL(38, 2) AS amount
FROM mart_sales
