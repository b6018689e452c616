-- The lines that count in the fact, with the time by which both line and invoice had arrived.
SELECT
    l.invoice_id,
    l.price_id,
    i.customer_id,
    l.product_id,
    i.customer_id AS location_id,
    dayofyear(i.invoice_date) || '-' || year(i.invoice_date) AS date_id,
    l.quantity * r.unit_price::DECIMAL(38, 2) * (100 - r.discount_pct) * 0.01 AS net_amount,
    l.quantity,
    r.unit_price,
    r.discount_pct,
    ((i.invoice_date - c.birth_date) * 4 // 1461)::INT AS age,
    i.invoice_date AS sale_date,
    l.loaded_at,
    greatest(l.loaded_at, i.loaded_at) AS complete_at
FROM invoice_lines l
JOIN products p ON p.product_id = l.product_id
JOIN prices r ON r.price_id = l.price_id
JOIN invoices i ON i.invoice_id = l.invoice_id
JOIN customers c ON c.customer_id = i.customer_id
WHERE i.invoice_date IS NOT NULL
