SELECT product_id, sum(quantity)::BIGINT AS quantity FROM invoice_lines GROUP BY product_id
