WITH lines AS (SELECT DISTINCT ON (line_id) * FROM order_line)
SELECT l.line_id, l.order_id, h.order_date, CAST(year(h.order_date) AS INTEGER) AS order_year,
       t.name AS territory_name, h.buyer_id, h.seller_id, l.product_id, p.name AS product_name,
       s.name AS subcategory_name, c.name AS category_name, l.qty, l.unit_price, l.unit_price_discount,
       CAST(CAST(l.qty AS DECIMAL(10,0)) * l.unit_price * CAST(1 - l.unit_price_discount AS DECIMAL(7,4)) AS DECIMAL(38,8)) AS line_value
FROM lines l JOIN order_header h ON h.order_id = l.order_id
LEFT JOIN territory t ON t.territory_id = h.territory_id
LEFT JOIN product p ON p.product_id = l.product_id
LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
LEFT JOIN product_category c ON c.category_id = s.category_id
