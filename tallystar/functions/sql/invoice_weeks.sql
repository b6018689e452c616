SELECT
    invoice_id,
    ceil(dayofyear(invoice_date) / 7)::INT AS week,
    week(invoice_date)::INT AS iso_week
FROM invoices
