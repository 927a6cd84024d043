WITH lines AS (
    SELECT DISTINCT ON (l.line_id) l.line_id, l.product_id, l.qty, h.order_date, h.territory_id
    FROM order_line l JOIN order_header h ON h.order_id = l.order_id
), per AS (
    SELECT t.name AS territory_name, CAST(year(l.order_date) AS INTEGER) AS order_year,
           l.product_id, SUM(l.qty) AS total_qty
    FROM lines l JOIN territory t ON t.territory_id = l.territory_id
    GROUP BY ALL
)
SELECT territory_name, order_year, product_id, CAST(total_qty AS BIGINT) AS total_qty
FROM per
QUALIFY ROW_NUMBER() OVER (PARTITION BY territory_name, order_year ORDER BY total_qty DESC, product_id) = 1
