WITH lines AS (
    SELECT DISTINCT ON (l.line_id) l.line_id, l.product_id, l.qty, h.buyer_id
    FROM order_line l JOIN order_header h ON h.order_id = l.order_id
), per AS (
    SELECT product_id, buyer_id, SUM(qty) AS buyer_qty,
           SUM(SUM(qty)) OVER (PARTITION BY product_id) AS product_qty
    FROM lines GROUP BY product_id, buyer_id
)
SELECT product_id, buyer_id, CAST(buyer_qty AS BIGINT) AS buyer_qty, CAST(product_qty AS BIGINT) AS product_qty
FROM per
QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY buyer_qty DESC, buyer_id) = 1
