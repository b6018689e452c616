-- uses: purchases
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT
        customer_id,
        ((SELECT max(invoice_date) FROM invoices) - max(sale_date))::INT AS recency,
        count(DISTINCT sale_date) AS frequency,
        coalesce(sum(net_amount), 0) AS monetary
    FROM purchases
    GROUP BY customer_id
)
