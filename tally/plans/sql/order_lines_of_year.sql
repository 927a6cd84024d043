SELECT DISTINCT ON (l.line_id) l.order_id, l.line_id, l.product_id, l.qty, h.buyer_id
FROM order_line l JOIN order_header h ON h.order_id = l.order_id
WHERE h.order_date >= TIMESTAMP '2024-01-01 00:00:00'
  AND h.order_date <  TIMESTAMP '2025-01-01 00:00:00'
