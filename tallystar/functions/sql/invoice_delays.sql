SELECT
    invoice_id,
    invoice_date + 30 AS due_date,
    trunc(epoch(loaded_at - invoice_date)) / 86400 AS days_to_load
FROM invoices
