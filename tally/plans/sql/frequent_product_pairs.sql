WITH b AS (SELECT DISTINCT order_id, product_id FROM order_line WHERE product_id IS NOT NULL),
single AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders,
       sa.n AS orders_a, sb.n AS orders_b
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN single sa ON sa.product_id = x.product_id
JOIN single sb ON sb.product_id = y.product_id
GROUP BY x.product_id, y.product_id, sa.n, sb.n
HAVING COUNT(*) >= 50
