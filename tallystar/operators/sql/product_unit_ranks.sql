-- uses: units_by_product
SELECT *, rank() OVER (ORDER BY quantity DESC NULLS FIRST) AS rank FROM units_by_product
