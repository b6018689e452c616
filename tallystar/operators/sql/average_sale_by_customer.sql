SELECT customer_id, avg(quantity * unit_price) AS avg_amount FROM mart_sales GROUP BY customer_id
