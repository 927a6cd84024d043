SELECT buyer_id, MAX(order_date) AS last_order,
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(MAX(order_date))) / 86400000000.0) AS INTEGER) AS recency_days,
       COUNT(DISTINCT order_id) AS frequency, CAST(SUM(subtotal) AS DECIMAL(29,4)) AS monetary
FROM order_header
WHERE order_date < TIMESTAMP '2026-01-01' AND status NOT IN (4, 6)
GROUP BY buyer_id
