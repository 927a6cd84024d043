SELECT product_id, name AS product_name, subcategory_id, list_price FROM product p
WHERE NOT EXISTS (SELECT 1 FROM order_line l WHERE l.product_id = p.product_id)
