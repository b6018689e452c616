-- uses: sales, dim_product_history
SELECT
    s.year,
    s.category,
    h.category AS category_as_sold,
    h.id IS NOT NULL AS listed,
    count(*) AS n_sales,
    sum(s.net_amount) AS revenue
FROM sales s
LEFT JOIN dim_product_history h
    ON h.id = s.product_id
    AND coalesce(h.valid_from, '-infinity') <= s.sale_date
    AND s.sale_date < coalesce(h.valid_to, 'infinity')
GROUP BY ALL
