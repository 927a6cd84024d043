WITH lines AS (
    SELECT DISTINCT ON (l.line_id) l.line_id, l.product_id, l.qty, h.order_date
    FROM order_line l JOIN order_header h ON h.order_id = l.order_id
), per_name AS (
    SELECT c.name AS category_name, CAST(year(l.order_date) AS INTEGER) AS order_year,
           p.name AS product_name, SUM(l.qty) AS total_qty
    FROM lines l JOIN product p ON p.product_id = l.product_id
    JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
    JOIN product_category c ON c.category_id = s.category_id
    GROUP BY ALL
)
SELECT category_name, order_year, product_name, CAST(total_qty AS BIGINT) AS total_qty
FROM per_name
QUALIFY ROW_NUMBER() OVER (PARTITION BY category_name, order_year ORDER BY total_qty DESC, product_name) = 1
