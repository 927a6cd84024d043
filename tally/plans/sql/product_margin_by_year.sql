WITH l AS (
    SELECT DISTINCT ON (x.line_id) x.*, h.order_date
    FROM order_line x JOIN order_header h ON h.order_id = x.order_id
), per AS (
    SELECT product_id, CAST(year(order_date) AS INTEGER) AS order_year, CAST(SUM(qty) AS BIGINT) AS units,
           CAST(COALESCE(SUM(CAST(CAST(qty AS DECIMAL(10,0)) * unit_price * CAST(1 - unit_price_discount AS DECIMAL(7,4)) AS DECIMAL(38,8))), 0) AS DECIMAL(38,8)) AS revenue
    FROM l WHERE unit_price IS NOT NULL GROUP BY ALL
)
SELECT per.product_id, per.order_year, per.units, per.revenue,
       CAST(CAST(per.units AS DECIMAL(20,0)) * p.standard_cost AS DECIMAL(38,8)) AS cost,
       CAST(per.revenue - CAST(per.units AS DECIMAL(20,0)) * p.standard_cost AS DECIMAL(38,8)) AS margin,
       CASE WHEN per.revenue = 0 THEN NULL
            ELSE CAST(per.revenue - CAST(per.units AS DECIMAL(20,0)) * p.standard_cost AS DOUBLE) / CAST(per.revenue AS DOUBLE) END AS margin_share
FROM per JOIN product p ON p.product_id = per.product_id
