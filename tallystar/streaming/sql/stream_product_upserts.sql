-- uses: changed_catalogue
SELECT * FROM changed_catalogue
