WITH amounts AS (
  SELECT order_id, product_id, sum(qty) AS qty FROM (SELECT DISTINCT line_id, order_id, product_id, qty FROM order_line) GROUP BY ALL
), orders AS (
  SELECT order_id, buyer_id, order_date, subtotal, map_from_entries(list((product_id, qty) ORDER BY product_id)) AS content
  FROM order_header JOIN amounts USING (order_id) WHERE status NOT IN (4, 6) GROUP BY ALL
)
SELECT b.order_id, arg_max(a.order_id, (a.order_date, a.order_id)) AS repeat_of, b.buyer_id, b.order_date, b.subtotal
FROM orders a JOIN orders b ON a.buyer_id = b.buyer_id AND a.content = b.content AND (a.order_date, a.order_id) < (b.order_date, b.order_id)
                            AND b.order_date <= a.order_date + INTERVAL 168 HOUR
GROUP BY ALL
