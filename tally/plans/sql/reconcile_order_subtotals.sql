WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, order_id,
           CAST(CAST(qty AS DECIMAL(10,0)) * unit_price * CAST(1 - unit_price_discount AS DECIMAL(7,4)) AS DECIMAL(38,8)) AS v
    FROM order_line
), sums AS (
    SELECT order_id, SUM(v) AS s FROM lines WHERE v IS NOT NULL GROUP BY order_id
)
SELECT h.order_id, h.subtotal, CAST(COALESCE(sums.s, 0) AS DECIMAL(38,8)) AS line_sum,
       CAST(h.subtotal - COALESCE(sums.s, 0) AS DECIMAL(38,8)) AS difference
FROM order_header h LEFT JOIN sums ON sums.order_id = h.order_id
WHERE abs(h.subtotal - COALESCE(sums.s, 0)) >= 0.01
