WITH lines AS (
    SELECT DISTINCT ON (l.line_id) l.line_id, l.order_id, h.buyer_id,
           CAST(CAST(l.qty AS DECIMAL(10,0)) * l.unit_price * CAST(1 - l.unit_price_discount AS DECIMAL(7,4)) AS DECIMAL(38,8)) AS v
    FROM order_line l JOIN order_header h ON h.order_id = l.order_id
)
SELECT buyer_id, CAST(SUM(v) AS DECIMAL(38,8)) AS revenue, COUNT(DISTINCT order_id) AS order_count
FROM lines WHERE v IS NOT NULL
GROUP BY buyer_id
ORDER BY revenue DESC, buyer_id
LIMIT 10
