WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, product_id, qty, unit_price FROM order_line
)
SELECT l.product_id, CAST(SUM(l.qty) AS BIGINT) AS total_qty,
       CAST(CAST(CAST(SUM(l.unit_price) * 10000 AS HUGEINT) // NULLIF(COUNT(l.unit_price), 0) AS DECIMAL(38,0)) / 10000 AS DECIMAL(19,4)) AS avg_unit_price,
       MIN(l.unit_price) AS min_unit_price, MAX(l.unit_price) AS max_unit_price,
       p.list_price
FROM lines l JOIN product p ON p.product_id = l.product_id
GROUP BY l.product_id, p.list_price
