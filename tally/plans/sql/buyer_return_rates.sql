SELECT buyer_id, CAST(sum(qty) AS BIGINT) AS units_bought,
       CAST(sum(greatest(0, least(qty, coalesce(back, 0)))) AS BIGINT) AS units_returned,
       units_returned / nullif(units_bought, 0) AS return_rate
FROM (SELECT DISTINCT line_id, order_id, qty FROM order_line)
JOIN order_header USING (order_id)
LEFT JOIN (SELECT line_id, sum(qty) AS back FROM line_return WHERE qty > 0 GROUP BY line_id) USING (line_id)
GROUP BY buyer_id
