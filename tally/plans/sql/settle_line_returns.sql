SELECT return_id, line_id, r.qty AS returned_qty,
       CAST(greatest(0, least(r.qty, greatest(l.qty, 0) - coalesce(sum(r.qty) OVER earlier, 0))) AS INTEGER) AS credited_qty,
       CAST(credited_qty * CAST(unit_price * (1 - unit_price_discount) AS DECIMAL(28, 8)) AS DECIMAL(38, 8)) AS refund
FROM line_return r JOIN (SELECT DISTINCT line_id, qty, unit_price, unit_price_discount FROM order_line) l USING (line_id)
WHERE r.qty > 0 AND unit_price IS NOT NULL
WINDOW earlier AS (PARTITION BY line_id ORDER BY returned_at, return_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
