-- uses: dim_customer
SELECT * FROM dim_customer WHERE sex = 'F' AND age_band = '<30 ans'
