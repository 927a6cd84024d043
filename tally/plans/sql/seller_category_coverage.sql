WITH req AS (
    SELECT DISTINCT c.name AS category_name, p.product_id
    FROM product p JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
    JOIN product_category c ON c.category_id = s.category_id
), cat AS (
    SELECT category_name, COUNT(*) AS catalogue FROM req GROUP BY category_name
), sold AS (
    SELECT DISTINCT h.seller_id, l.product_id
    FROM order_line l JOIN order_header h ON h.order_id = l.order_id WHERE h.seller_id IS NOT NULL
)
SELECT r.category_name, s.seller_id, COUNT(*) AS sold, cat.catalogue,
       CAST(COUNT(*) AS DOUBLE) / cat.catalogue AS coverage
FROM req r JOIN sold s ON s.product_id = r.product_id JOIN cat ON cat.category_name = r.category_name
GROUP BY r.category_name, s.seller_id, cat.catalogue
