-- uses: billed_lines
SELECT
    * EXCLUDE (price_id, sale_date, loaded_at, complete_at),
    count(*) OVER (
        PARTITION BY customer_id, product_id, date_id, quantity, unit_price, discount_pct
    ) AS n_alike
FROM billed_lines
