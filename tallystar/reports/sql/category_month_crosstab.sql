-- uses: sales
SELECT
    year,
    category,
    sum(net_amount) FILTER (month = 1) AS m01,
    sum(net_amount) FILTER (month = 2) AS m02,
    sum(net_amount) FILTER (month = 3) AS m03,
    sum(net_amount) FILTER (month = 4) AS m04,
    sum(net_amount) FILTER (month = 5) AS m05,
    sum(net_amount) FILTER (month = 6) AS m06,
    sum(net_amount) FILTER (month = 7) AS m07,
    sum(net_amount) FILTER (month = 8) AS m08,
    sum(net_amount) FILTER (month = 9) AS m09,
    sum(net_amount) FILTER (month = 10) AS m10,
    sum(net_amount) FILTER (month = 11) AS m11,
    sum(net_amount) FILTER (month = 12) AS m12,
    sum(net_amount) AS total
FROM sales
GROUP BY year, category
