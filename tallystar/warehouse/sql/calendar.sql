-- The date dimension with the date of each row.
SELECT
    sale_date,
    dayofyear(sale_date) || '-' || year(sale_date) AS id,
    dayofyear(sale_date)::INT AS day_of_year,
    month(sale_date)::INT AS month,
    year(sale_date)::INT AS year,
    quarter(sale_date)::INT AS quarter,
    ceil(dayofyear(sale_date) / 7)::INT AS week,
    rpad(upper(dayname(sale_date)), 9, ' ') AS day_name
FROM (
    SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE
    FROM invoices
) days (sale_date)
