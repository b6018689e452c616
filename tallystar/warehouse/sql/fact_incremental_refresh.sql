-- uses: purchases
SELECT
    * EXCLUDE (sale_date, known_at),
    (known_at >= TIMESTAMP '2011-07-01')::INT + (known_at >= TIMESTAMP '2011-10-01')::INT AS batch
FROM purchases
