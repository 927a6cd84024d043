SELECT order_id, order_date, status, subtotal FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM order_line l WHERE l.order_id = h.order_id)
