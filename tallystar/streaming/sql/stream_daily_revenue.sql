-- uses: billed_lines, dim_product
SELECT
    sale_date AS invoice_date,
    category,
    count(*) AS n_lines,
    count(*) FILTER (loaded_at::DATE > sale_date + 7) AS n_late,
    sum(net_amount) AS revenue
FROM billed_lines
JOIN dim_product ON id = product_id
GROUP BY ALL
