WITH price_list AS (
    SELECT DISTINCT ON (product_id, valid_from) *
    FROM prices
    WHERE valid_from IS NOT NULL
    ORDER BY price_id DESC
)
SELECT
    l.invoice_id,
    i.invoice_date,
    l.product_id,
    l.quantity,
    l.price_id,
    due.price_id AS expected_price_id,
    l.quantity * 0.01 * (
        billed.unit_price::DECIMAL(38, 2) * (100 - billed.discount_pct)
        - due.unit_price::DECIMAL(38, 2) * (100 - due.discount_pct)
    ) AS overcharge
FROM invoice_lines l
JOIN invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN prices billed ON billed.price_id = l.price_id
ASOF LEFT JOIN price_list due ON due.product_id = l.product_id AND due.valid_from <= i.invoice_date
WHERE l.product_id IS NOT NULL
    AND i.invoice_date IS NOT NULL
    AND (l.price_id = due.price_id) IS NOT TRUE
