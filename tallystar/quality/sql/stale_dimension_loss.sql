-- uses: purchases
WITH early AS (SELECT * FROM invoices WHERE loaded_at < TIMESTAMP '2011-07-01'),
faults AS (
    SELECT
        *,
        (customer_id IN (SELECT customer_id FROM early)) IS NOT TRUE AS no_customer,
        (
            sale_date >= (SELECT min(invoice_date) FROM early)
            AND sale_date <= (SELECT max(invoice_date) FROM early)
        ) IS NOT TRUE AS no_date
    FROM purchases
)
SELECT
    year(sale_date)::INT AS year,
    month(sale_date)::INT AS month,
    count(*) AS n_sales,
    count(*) FILTER (no_customer) AS n_missing_customer,
    count(*) FILTER (no_date) AS n_missing_date,
    count(*) FILTER (no_customer OR no_date) AS n_lost,
    coalesce(sum(net_amount) FILTER (no_customer OR no_date), 0) AS lost_revenue
FROM faults
GROUP BY ALL
