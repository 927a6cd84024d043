WITH req AS (
    SELECT DISTINCT p.product_id
    FROM product p JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
    JOIN product_category c ON c.category_id = s.category_id
    WHERE c.name = 'Bikes'
), sold AS (
    SELECT DISTINCT h.seller_id, l.product_id
    FROM order_line l JOIN order_header h ON h.order_id = l.order_id WHERE h.seller_id IS NOT NULL
), cands AS (
    SELECT DISTINCT seller_id FROM sold WHERE product_id IN (SELECT product_id FROM req)
)
SELECT c.seller_id, r.product_id FROM cands c CROSS JOIN req r
WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.seller_id = c.seller_id AND s.product_id = r.product_id)
