WITH per AS (
    SELECT seller_id, CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS order_count,
           CAST(SUM(subtotal) AS DECIMAL(29,4)) AS total_sales
    FROM order_header WHERE seller_id IS NOT NULL GROUP BY ALL
)
SELECT p.seller_id, p.order_year, p.order_count, p.total_sales, s.sales_quota,
       CAST(p.total_sales AS DOUBLE) / CAST(s.sales_quota AS DOUBLE) AS attainment
FROM per p JOIN seller s ON s.seller_id = p.seller_id
WHERE s.sales_quota IS NOT NULL AND s.sales_quota > 0
