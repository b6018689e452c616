-- uses: dimension_validation_run, calendar
SELECT DISTINCT
    e.run_tag, e.id, p.designation, c.sex, c.birth_date, c.address, d.sale_date AS calendar_date
FROM dimension_validation_run e
LEFT JOIN products p ON p.product_id::TEXT = if(e.run_tag = 'test dim prod', e.id, NULL)
LEFT JOIN customers c
    ON c.customer_id::TEXT = if(e.run_tag IN ('test dim client', 'test dim lieu'), e.id, NULL)
LEFT JOIN calendar d ON d.id = if(e.run_tag = 'test dim temps', e.id, NULL)
