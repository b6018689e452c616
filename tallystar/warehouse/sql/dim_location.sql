SELECT
    customer_id AS id,
    left(tokens[3], 3) AS country_code,
    tokens[3] AS country,
    tokens[2] AS city,
    tokens[1] AS postal_code
FROM (
    SELECT
        customer_id,
        regexp_extract_all(regexp_replace(address, '^[^,]*,', ''), '[^,]+') AS tokens
    FROM customers
)
