-- uses: purchases
WITH members AS (
    SELECT customer_id, date_trunc('month', min(sale_date))::DATE AS cohort_month
    FROM purchases
    GROUP BY customer_id
),
grid AS (
    SELECT
        cohort_month,
        unnest(generate_series(0, date_diff('month', cohort_month, last_day)))::INT AS months_since,
        cohort_size
    FROM (
        SELECT
            cohort_month,
            count(*) AS cohort_size,
            (SELECT max(invoice_date) FROM invoices) AS last_day
        FROM members
        GROUP BY cohort_month
    )
),
activity AS (
    SELECT *, date_diff('month', cohort_month, sale_date) AS months_since
    FROM purchases
    JOIN members USING (customer_id)
)
SELECT
    cohort_month,
    months_since,
    cohort_size,
    count(DISTINCT customer_id) AS n_active,
    n_active / cohort_size AS retention,
    coalesce(sum(net_amount), 0) AS revenue
FROM grid
LEFT JOIN activity USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
