-- uses: billed_lines, dim_location
WITH valued AS (
    SELECT invoice_id, year(sale_date)::INT AS year, country, sum(net_amount) AS value
    FROM billed_lines
    JOIN dim_location ON id = customer_id
    WHERE net_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    year,
    country,
    grouping(year, country)::INT AS grouping_id,
    count(*) AS n_invoices,
    list_sort(list(value))[(count(*) * 50 + 99) // 100] AS p50,
    list_sort(list(value))[(count(*) * 90 + 99) // 100] AS p90,
    list_sort(list(value))[(count(*) * 99 + 99) // 100] AS p99
FROM valued
GROUP BY ROLLUP (year, country)
HAVING count(*) > 0
