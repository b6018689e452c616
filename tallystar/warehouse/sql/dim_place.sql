-- uses: dim_location
SELECT
    min(id) AS place_id,
    nullif(nfc_normalize(lower(trim(l.country, ' '))), '') AS country,
    nullif(nfc_normalize(lower(trim(l.city, ' '))), '') AS city,
    nullif(nfc_normalize(lower(trim(l.postal_code, ' '))), '') AS postal_code,
    count(*) AS n_customers,
    count(DISTINCT [l.country, l.city, l.postal_code]) AS n_spellings
FROM dim_location l
GROUP BY 2, 3, 4
