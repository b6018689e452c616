SELECT
    product_id,
    regexp_extract_all(designation, '[^ .]+')[1] AS first_word,
    regexp_extract_all(designation, '[^ .]+')[2] AS second_word,
    regexp_extract_all(designation, '[0-9]+')[1] AS first_number,
    regexp_extract_all(designation, '[^.]+')[2] AS second_field
FROM products
