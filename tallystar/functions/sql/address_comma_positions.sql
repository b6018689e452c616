SELECT
    customer_id,
    length(regexp_extract(address, '^([^,]*,){1}'))::INT AS comma_1,
    length(regexp_extract(address, '^([^,]*,){2}'))::INT AS comma_2,
    length(regexp_extract(address, '^([^,]*,){3}'))::INT AS comma_3,
    length(regexp_extract(address, '^([^,]*,){4}'))::INT AS comma_4
FROM customers
