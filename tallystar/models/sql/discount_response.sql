-- uses: sales
SELECT
    category,
    count(*) AS n_sales,
    if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope,
    if(count(DISTINCT discount_pct) > 1, regr_intercept(quantity, discount_pct), NULL) AS intercept,
    CASE
        WHEN count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1
        THEN regr_r2(quantity, discount_pct)
    END AS r_squared
FROM sales
WHERE quantity > 0 AND discount_pct IS NOT NULL
GROUP BY category
