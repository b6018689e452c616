-- uses: calendar, purchases
SELECT
    year,
    quarter,
    rpad(
        ['LUNDI', 'MARDI', 'MERCREDI', 'JEUDI', 'VENDREDI', 'SAMEDI', 'DIMANCHE']
            [isodow(sale_date)],
        8,
        ' '
    ) AS day_name,
    count(DISTINCT sale_date) AS n_days,
    count(*) FILTER (date_id IS NULL) AS n_idle_days,
    coalesce(sum(net_amount), 0) AS revenue,
    revenue / n_days AS avg_daily_revenue
FROM calendar
LEFT JOIN purchases USING (sale_date)
GROUP BY 1, 2, 3
