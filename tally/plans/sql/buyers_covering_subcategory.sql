WITH req AS (
    SELECT DISTINCT product_id FROM product WHERE subcategory_id = 29
), bought AS (
    SELECT DISTINCT h.buyer_id, l.product_id
    FROM order_line l JOIN order_header h ON h.order_id = l.order_id
    WHERE l.product_id IN (SELECT product_id FROM req)
)
SELECT buyer_id FROM bought GROUP BY buyer_id
HAVING COUNT(*) = (SELECT COUNT(*) FROM req)
