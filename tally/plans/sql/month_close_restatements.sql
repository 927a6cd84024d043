WITH orders AS (
  SELECT territory_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start, subtotal,
         modified_at < date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS in_time
  FROM order_header
)
SELECT territory_id, month_start, count(*) FILTER (in_time) AS orders_at_close,
       coalesce(sum(subtotal) FILTER (in_time), 0) AS sales_at_close,
       count(*) AS orders_now, sum(subtotal) AS sales_now,
       coalesce(sum(subtotal) FILTER (NOT in_time), 0) AS restated_sales
FROM orders GROUP BY territory_id, month_start
