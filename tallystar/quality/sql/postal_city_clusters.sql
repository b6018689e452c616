-- uses: dim_location
WITH RECURSIVE pairs AS (
    SELECT postal_code, city, min(id) AS id, count(*) AS n
    FROM dim_location
    WHERE postal_code IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
),
touching AS (
    SELECT a.id, b.id AS other FROM pairs a JOIN pairs b USING (postal_code)
    UNION
    SELECT a.id, b.id FROM pairs a JOIN pairs b USING (city)
),
reached AS (
    SELECT id, id AS origin FROM pairs
    UNION
    SELECT other, origin FROM reached JOIN touching USING (id) WHERE origin < other
)
SELECT
    postal_code,
    city,
    cluster_id,
    count(DISTINCT postal_code) OVER cluster AS n_postal_codes,
    count(DISTINCT city) OVER cluster AS n_cities,
    (sum(n) OVER cluster)::BIGINT AS n_customers
FROM pairs
JOIN (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id) USING (id)
WINDOW cluster AS (PARTITION BY cluster_id)
