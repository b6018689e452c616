-- uses: billed_lines
WITH inflated AS (
    SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY product_id) AS usual_price
    FROM prices
    WHERE product_id IS NOT NULL AND unit_price > 0
    QUALIFY unit_price >= 20 * usual_price
), sold AS (
    SELECT min(price_id) AS price_id, quantity, sale_date
    FROM billed_lines
    WHERE price_id IN (SELECT price_id FROM inflated)
    GROUP BY customer_id, product_id, sale_date, quantity, unit_price, discount_pct
)
SELECT
    price_id,
    product_id,
    unit_price,
    usual_price,
    count(sale_date) AS n_sales,
    sum(quantity * (unit_price - usual_price)::DECIMAL(38, 2) * (100 - discount_pct) * 0.01)
        AS excess_amount
FROM inflated
LEFT JOIN sold USING (price_id)
GROUP BY ALL
