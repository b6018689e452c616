-- uses: billed_lines
-- The distinct purchases, with the time at which each first became known.
SELECT * EXCLUDE (invoice_id, price_id, loaded_at, complete_at), min(complete_at) AS known_at
FROM billed_lines
GROUP BY ALL
