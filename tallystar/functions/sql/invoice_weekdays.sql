SELECT
    invoice_id,
    rpad(upper(dayname(invoice_date)), 9, ' ') AS day_name_en,
    rpad(
        ['LUNDI', 'MARDI', 'MERCREDI', 'JEUDI', 'VENDREDI', 'SAMEDI', 'DIMANCHE']
            [isodow(invoice_date)],
        8,
        ' '
    ) AS day_name_fr
FROM invoices
