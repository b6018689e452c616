SELECT l.*, i.invoice_id IS NOT NULL AS matched, i.customer_id, i.invoice_date
FROM invoice_lines l
LEFT JOIN invoices i
    ON i.invoice_id = l.invoice_id
    AND l.loaded_at BETWEEN i.loaded_at - INTERVAL 24 HOUR AND i.loaded_at + INTERVAL 168 HOUR
