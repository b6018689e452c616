SELECT
    l.invoice_id,
    l.product_id,
    quantity * unit_price::DECIMAL(38, 2) AS gross_amount,
    gross_amount * (100 - discount_pct) * 0.01 AS net_amount
FROM invoice_lines l
JOIN prices USING (price_id)
