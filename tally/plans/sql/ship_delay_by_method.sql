SELECT ship_method_id, CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS shipped,
       AVG(floor((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0)) AS mean_days,
       CAST(MAX(floor((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0)) AS INTEGER) AS max_days,
       CAST(COUNT(*) FILTER (WHERE ship_date > due_date) AS DOUBLE) / COUNT(*) AS late_share
FROM order_header WHERE ship_date IS NOT NULL
GROUP BY ship_method_id, year(order_date)
