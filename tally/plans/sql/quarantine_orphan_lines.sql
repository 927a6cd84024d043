WITH lines AS (SELECT DISTINCT ON (line_id) * FROM order_line)
SELECT line_id, order_id, product_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = l.order_id) THEN 'no_order'
            WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = l.product_id) THEN 'no_product'
            WHEN qty <= 0 THEN 'bad_qty'
            WHEN unit_price IS NULL THEN 'no_price' END AS reason
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = l.order_id)
   OR NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = l.product_id)
   OR qty <= 0 OR unit_price IS NULL
