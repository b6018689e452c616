-- uses: calendar
SELECT sale_date AS invoice_date FROM calendar
