WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, product_id, qty FROM order_line
), totals AS (
    SELECT product_id, SUM(qty) AS total_qty FROM lines GROUP BY product_id
)
SELECT p.subcategory_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY p.subcategory_id ORDER BY t.total_qty DESC, t.product_id) AS INTEGER) AS rank,
       t.product_id, p.name AS product_name, CAST(t.total_qty AS BIGINT) AS total_qty
FROM totals t JOIN product p ON p.product_id = t.product_id
WHERE p.subcategory_id IS NOT NULL
QUALIFY rank <= 3
