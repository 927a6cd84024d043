SELECT buyer_id, CAST(year(order_date) AS INTEGER) AS order_year,
       COUNT(DISTINCT order_id) AS order_count, CAST(SUM(subtotal) AS DECIMAL(29,4)) AS total_sales,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order
FROM order_header GROUP BY buyer_id, year(order_date)
