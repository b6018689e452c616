SELECT
    year,
    outcome,
    count(*) AS n_lines,
    sum(quantity)::BIGINT AS total_quantity,
    sum(net_amount) AS amount
FROM (
    SELECT
        year(i.invoice_date)::INT AS year,
        l.quantity,
        l.quantity * r.unit_price::DECIMAL(38, 2) * (100 - r.discount_pct) * 0.01 AS net_amount,
        CASE
            WHEN i.invoice_id IS NULL THEN 'no_invoice'
            WHEN i.invoice_date IS NULL THEN 'no_date'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN r.price_id IS NULL THEN 'no_price'
            WHEN row_number() OVER same_purchase = 1 THEN 'kept'
            ELSE 'collapsed'
        END AS outcome
    FROM invoice_lines l
    LEFT JOIN invoices i ON i.invoice_id = l.invoice_id
    LEFT JOIN customers c ON c.customer_id = i.customer_id
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN prices r ON r.price_id = l.price_id
    WINDOW same_purchase AS (
        PARTITION BY
            i.customer_id, l.product_id, i.invoice_date, l.quantity,
            r.unit_price, r.discount_pct, r.price_id IS NULL
    )
)
GROUP BY year, outcome
