-- uses: dim_product
SELECT *, (rank() OVER (PARTITION BY year, week ORDER BY total_quantity DESC))::INT AS rank
FROM (
    SELECT
        year(loaded_at)::INT AS year,
        ceil(dayofyear(loaded_at) / 7)::INT AS week,
        id,
        name,
        sum(quantity)::BIGINT AS total_quantity
    FROM invoice_lines
    JOIN dim_product ON id = product_id
    WHERE quantity IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 3
