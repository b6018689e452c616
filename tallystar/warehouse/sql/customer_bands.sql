-- Each buyer's band over all invoices, and over those loaded before the second half of 2011.
SELECT
    scope,
    customer_id AS id,
    sex,
    CASE
        WHEN max(invoice_date) - birth_date < 30 * 365.25 THEN '<30 ans'
        WHEN max(invoice_date) - birth_date < 46 * 365.25 THEN '30-45 ans'
        WHEN max(invoice_date) - birth_date < 61 * 365.25 THEN '46-60 ans'
        ELSE '>60 ans'
    END AS age_band,
    max(invoice_date) AS last_invoice_date,
    count(*) AS n_invoices
FROM (
    SELECT 'all' AS scope, * FROM invoices
    UNION ALL
    SELECT 'early', * FROM invoices WHERE loaded_at < TIMESTAMP '2011-07-01'
)
JOIN customers USING (customer_id)
GROUP BY scope, customer_id, sex, birth_date
