-- uses: purchases, calendar
WITH visits AS (
    SELECT *, sale_date = min(sale_date) OVER (PARTITION BY customer_id) AS is_first
    FROM (SELECT DISTINCT customer_id, sale_date FROM purchases)
),
echoes AS (SELECT *, unnest(range(365))::INT AS days_ago FROM visits)
SELECT
    c.sale_date,
    count(*) FILTER (days_ago = 0 AND is_first) AS new_buyers,
    count(DISTINCT customer_id) FILTER (days_ago < 1) AS buyers_1d,
    count(DISTINCT customer_id) FILTER (days_ago < 30) AS buyers_30d,
    count(DISTINCT customer_id) AS buyers_365d
FROM calendar c
LEFT JOIN echoes e ON e.sale_date + e.days_ago = c.sale_date
GROUP BY c.sale_date
