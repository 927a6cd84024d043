WITH lines AS (
    SELECT DISTINCT ON (l.line_id) l.line_id, l.product_id, l.qty, h.order_date,
           CAST(CAST(l.qty AS DECIMAL(10,0)) * l.unit_price * CAST(1 - l.unit_price_discount AS DECIMAL(7,4)) AS DECIMAL(38,8)) AS v
    FROM order_line l JOIN order_header h ON h.order_id = l.order_id
)
SELECT c.name AS category_name, CAST(year(l.order_date) AS INTEGER) AS order_year,
       CAST(SUM(l.qty) AS BIGINT) AS units, CAST(COALESCE(SUM(l.v), 0) AS DECIMAL(38,8)) AS revenue,
       COUNT(*) AS line_count
FROM lines l JOIN product p ON p.product_id = l.product_id
JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
JOIN product_category c ON c.category_id = s.category_id
GROUP BY c.name, year(l.order_date)
