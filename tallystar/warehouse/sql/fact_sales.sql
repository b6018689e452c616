-- uses: purchases
SELECT * EXCLUDE (sale_date, known_at) FROM purchases
