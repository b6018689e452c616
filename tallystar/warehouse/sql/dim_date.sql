-- uses: calendar
SELECT * EXCLUDE (sale_date) FROM calendar
