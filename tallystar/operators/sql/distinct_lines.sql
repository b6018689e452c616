SELECT DISTINCT invoice_id, product_id, quantity, price_id FROM invoice_lines
