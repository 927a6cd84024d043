WITH pb AS (
    SELECT buyer_id, COUNT(*) AS orders, SUM(subtotal) AS sales, MIN(order_date) AS first_order,
           MAX(order_date) AS last_order
    FROM order_header GROUP BY buyer_id
), ps AS (
    SELECT b.store_id, COUNT(*) AS buyers, COUNT(pb.orders) AS ordering_buyers, SUM(pb.orders) AS orders,
           SUM(pb.sales) AS sales, MIN(pb.first_order) AS first_order, MAX(pb.last_order) AS last_order
    FROM buyer b LEFT JOIN pb ON pb.buyer_id = b.buyer_id
    WHERE b.store_id IS NOT NULL GROUP BY b.store_id
)
SELECT s.store_id, s.name AS store_name, COALESCE(ps.buyers, 0) AS buyers,
       COALESCE(ps.ordering_buyers, 0) AS ordering_buyers, CAST(COALESCE(ps.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(ps.sales, 0) AS DECIMAL(29,4)) AS total_sales, ps.first_order, ps.last_order
FROM store s LEFT JOIN ps ON ps.store_id = s.store_id
