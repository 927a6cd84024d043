WITH lines AS (
    SELECT DISTINCT ON (l.line_id) l.line_id, l.product_id, l.qty, l.unit_price, h.buyer_id
    FROM order_line l JOIN order_header h ON h.order_id = l.order_id
    WHERE h.order_date >= TIMESTAMP '2024-01-01' AND h.order_date < TIMESTAMP '2025-01-01'
), per_product AS (
    SELECT product_id, SUM(qty) AS total_qty,
           CAST((CAST(SUM(unit_price) * 10000 AS HUGEINT) // NULLIF(COUNT(unit_price), 0)) AS DECIMAL(38,0)) / 10000 AS avg_raw
    FROM lines GROUP BY product_id
), per_buyer AS (
    SELECT product_id, buyer_id, SUM(qty) AS q,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY SUM(qty) DESC, buyer_id) AS rn
    FROM lines GROUP BY product_id, buyer_id
), names AS (
    SELECT b.buyer_id,
           CASE WHEN s.store_id IS NOT NULL THEN s.name
                WHEN p.person_id IS NOT NULL THEN COALESCE(p.first_name, '') || ' ' || COALESCE(p.last_name, '')
                ELSE ' ' END AS buyer_name
    FROM buyer b LEFT JOIN store s ON s.store_id = b.store_id
                 LEFT JOIN person p ON p.person_id = b.person_id
)
SELECT pp.product_id, pr.name AS product_name, CAST(pp.total_qty AS BIGINT) AS total_qty,
       pb.buyer_id, n.buyer_name, CAST(pp.avg_raw AS DECIMAL(19,4)) AS avg_unit_price, pr.list_price
FROM per_product pp
JOIN product pr ON pr.product_id = pp.product_id AND pr.list_price > 1000
JOIN per_buyer pb ON pb.product_id = pp.product_id AND pb.rn = 1
JOIN names n ON n.buyer_id = pb.buyer_id
ORDER BY pp.total_qty DESC, pp.product_id
LIMIT 10
