WITH daily AS (
  SELECT product_id, CAST(order_date AS DATE) AS day, sum(qty) AS units
  FROM (SELECT DISTINCT line_id, order_id, product_id, qty FROM order_line) JOIN order_header USING (order_id) GROUP BY ALL
), starts AS (
  SELECT product_id, unnest(generate_series(min(day), (SELECT CAST(max(order_date) AS DATE) FROM order_header) - 13, INTERVAL 1 DAY)) AS start
  FROM daily GROUP BY product_id
), periods AS (
  SELECT s.product_id, start, coalesce(sum(units), 0) AS demand
  FROM starts s LEFT JOIN daily d ON d.product_id = s.product_id AND d.day BETWEEN start AND start + INTERVAL 13 DAY GROUP BY ALL
)
SELECT product_id, count(*) AS periods, CAST(list_sort(list(demand))[(count(*) * 95 + 99) // 100] AS BIGINT) AS reorder_level,
       CAST(max(demand) AS BIGINT) AS highest_demand
FROM periods GROUP BY product_id
