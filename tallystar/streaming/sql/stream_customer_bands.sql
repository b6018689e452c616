-- uses: customer_bands
SELECT * EXCLUDE (scope) FROM customer_bands WHERE scope = 'all'
