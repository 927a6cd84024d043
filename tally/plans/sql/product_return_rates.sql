SELECT product_id, CAST(sum(qty) AS BIGINT) AS units_sold,
       CAST(sum(greatest(0, least(qty, coalesce(back, 0)))) AS BIGINT) AS units_returned,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM (SELECT DISTINCT line_id, product_id, qty FROM order_line)
LEFT JOIN (SELECT line_id, sum(qty) AS back FROM line_return WHERE qty > 0 GROUP BY line_id) USING (line_id)
GROUP BY product_id
