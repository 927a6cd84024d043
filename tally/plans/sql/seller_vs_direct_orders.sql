SELECT t.name AS territory_name, CAST(year(h.order_date) AS INTEGER) AS order_year,
       COUNT(DISTINCT h.order_id) FILTER (WHERE h.seller_id IS NOT NULL) AS seller_orders,
       CAST(COALESCE(SUM(h.subtotal) FILTER (WHERE h.seller_id IS NOT NULL), 0) AS DECIMAL(29,4)) AS seller_sales,
       COUNT(DISTINCT h.order_id) FILTER (WHERE h.seller_id IS NULL) AS direct_orders,
       CAST(COALESCE(SUM(h.subtotal) FILTER (WHERE h.seller_id IS NULL), 0) AS DECIMAL(29,4)) AS direct_sales
FROM order_header h JOIN territory t ON t.territory_id = h.territory_id
GROUP BY t.name, year(h.order_date)
