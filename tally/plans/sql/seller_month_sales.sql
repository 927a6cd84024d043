SELECT seller_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       COUNT(DISTINCT order_id) AS order_count, CAST(SUM(subtotal) AS DECIMAL(29,4)) AS total_sales
FROM order_header WHERE seller_id IS NOT NULL
GROUP BY ALL
