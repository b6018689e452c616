SELECT
    record_id,
    quantity,
    CASE WHEN quantity SIMILAR TO ' *-?[0-9]{1,9} *' THEN quantity::INT END AS as_number,
    as_number::TEXT AS as_text
FROM staged_lines
