SELECT
    invoice_id,
    dayofyear(invoice_date)::INT AS day_of_year,
    month(invoice_date)::INT AS month,
    year(invoice_date)::INT AS year,
    quarter(invoice_date)::INT AS quarter
FROM invoices
