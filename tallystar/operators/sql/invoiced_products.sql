SELECT * FROM products WHERE product_id IN (SELECT product_id FROM invoice_lines)
