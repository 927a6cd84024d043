WITH lines AS (
  SELECT DISTINCT line_id, order_id, product_id, qty, CAST(unit_price * (1 - unit_price_discount) AS DECIMAL(28, 8)) AS price
  FROM order_line WHERE unit_price IS NOT NULL
), back AS (
  SELECT line_id, sum(qty) AS units FROM line_return WHERE qty > 0 GROUP BY line_id
)
SELECT territory_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start, category_id,
       sum(qty * price) AS gross_sales,
       sum(greatest(0, least(qty, coalesce(units, 0))) * price) AS refunds,
       sum((qty - greatest(0, least(qty, coalesce(units, 0)))) * price) AS net_sales
FROM lines JOIN order_header USING (order_id) LEFT JOIN back USING (line_id)
LEFT JOIN product USING (product_id) LEFT JOIN product_subcategory USING (subcategory_id)
GROUP BY ALL
