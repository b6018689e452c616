-- uses: customer_bands
SELECT id, sex, age_band FROM customer_bands WHERE scope = 'all'
