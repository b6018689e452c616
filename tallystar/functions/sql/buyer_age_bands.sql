-- uses: buyer_ages
SELECT
    *,
    CASE
        WHEN age > 60 THEN '>60 ans'
        WHEN age > 45 THEN '46-60 ans'
        WHEN age > 29 THEN '30-45 ans'
        WHEN age IS NOT NULL THEN '<30 ans'
    END AS age_band
FROM buyer_ages
