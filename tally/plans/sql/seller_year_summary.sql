SELECT seller_id, CAST(year(order_date) AS INTEGER) AS order_year,
       COUNT(DISTINCT order_id) AS order_count, CAST(SUM(subtotal) AS DECIMAL(29,4)) AS total_sales
FROM order_header WHERE seller_id IS NOT NULL
GROUP BY seller_id, year(order_date)
HAVING COUNT(DISTINCT order_id) > 0 AND SUM(subtotal) > 0
