SELECT * FROM mart_sales JOIN mart_time USING (time_id) WHERE year IN (2009, 2010)
