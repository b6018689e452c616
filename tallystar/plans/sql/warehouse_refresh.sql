-- uses: refresh_star, purchases, customer_bands
SELECT 'refreshed' AS stage, * FROM refresh_star
UNION ALL
SELECT unnest(['built', 'appended']), *
FROM (
    SELECT * FROM refresh_star WHERE table_name IN ('dim_product', 'dim_location')
    UNION ALL
    SELECT 'dim_customer', count(*), NULL FROM customer_bands WHERE scope = 'early'
    UNION ALL
    SELECT 'dim_date', coalesce(max(invoice_date) - min(invoice_date) + 1, 0), NULL
    FROM invoices
    WHERE loaded_at < TIMESTAMP '2011-07-01'
    UNION ALL
    SELECT 'fact_sales', count(*), sum(net_amount)
    FROM purchases
    WHERE known_at < TIMESTAMP '2011-07-01'
)
