WITH typed AS (
    SELECT DISTINCT
        record_id,
        invoice_id,
        customer_id,
        CASE
            WHEN trim(invoice_date, ' ') SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                AND trim(invoice_date, ' ') NOT LIKE '0000%'
            THEN try_cast(invoice_date AS DATE)
        END AS invoice_date,
        product_id,
        CASE WHEN trim(quantity, ' ') SIMILAR TO '-?[0-9]{1,9}' THEN quantity::INT END AS quantity,
        price_id
    FROM staged_lines
),
checked AS (
    SELECT
        *,
        CASE
            WHEN invoice_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR price_id IS NULL
                THEN 'missing_id'
            WHEN invoice_date IS NULL THEN 'bad_date'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN invoice_id IN (SELECT invoice_id FROM invoices) THEN 'known_invoice'
        END AS fault
    FROM typed
),
disputed AS (
    SELECT invoice_id
    FROM checked
    WHERE fault IS NULL
    GROUP BY invoice_id
    HAVING count(DISTINCT (customer_id, invoice_date)) > 1
)
SELECT
    * EXCLUDE (fault),
    coalesce(fault, if(invoice_id IN (FROM disputed), 'header_conflict', 'loaded')) AS status
FROM checked
