WITH o AS (
    SELECT CAST(year(h.order_date) AS INTEGER) AS order_year, t.territory_group, t.name AS territory_name,
           h.order_id, h.subtotal
    FROM order_header h JOIN territory t ON t.territory_id = h.territory_id
)
SELECT order_year, territory_group, territory_name, 'territory' AS level, COUNT(*) AS order_count,
       CAST(SUM(subtotal) AS DECIMAL(29,4)) AS total_sales
FROM o GROUP BY order_year, territory_group, territory_name
UNION ALL
SELECT order_year, territory_group, NULL, 'group', COUNT(*), CAST(SUM(subtotal) AS DECIMAL(29,4))
FROM o GROUP BY order_year, territory_group
UNION ALL
SELECT order_year, NULL, NULL, 'all', COUNT(*), CAST(SUM(subtotal) AS DECIMAL(29,4))
FROM o GROUP BY order_year
