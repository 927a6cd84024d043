WITH l AS (
    SELECT DISTINCT ON (x.line_id) x.*, CAST(date_trunc('month', h.order_date) AS DATE) AS month_start
    FROM order_line x JOIN order_header h ON h.order_id = x.order_id
), per AS (
    SELECT month_start, product_id, special_offer_id, COUNT(*) AS lines, SUM(qty) AS units,
           COALESCE(SUM(CAST(CAST(qty AS DECIMAL(10,0)) * unit_price * CAST(1 - unit_price_discount AS DECIMAL(7,4)) AS DECIMAL(38,8))), 0) AS revenue
    FROM l GROUP BY ALL
), agg AS (
    SELECT o.special_offer_id, o.month_start, SUM(o.lines) AS offer_lines, SUM(o.units) AS offer_units,
           CAST(SUM(o.revenue) AS DECIMAL(38,8)) AS offer_revenue,
           CAST(COALESCE(SUM(b.lines), 0) AS BIGINT) AS base_lines,
           CAST(COALESCE(SUM(b.units), 0) AS BIGINT) AS base_units
    FROM per o LEFT JOIN per b ON b.month_start = o.month_start AND b.product_id = o.product_id
                              AND b.special_offer_id = 1
    WHERE o.special_offer_id <> 1
    GROUP BY o.special_offer_id, o.month_start
)
SELECT special_offer_id, month_start, CAST(offer_lines AS BIGINT) AS offer_lines,
       CAST(offer_units AS BIGINT) AS offer_units, offer_revenue, base_lines, base_units,
       CASE WHEN base_lines = 0 OR base_units = 0 THEN NULL
            ELSE (CAST(offer_units AS DOUBLE) / offer_lines) / (CAST(base_units AS DOUBLE) / base_lines) - 1 END AS uplift
FROM agg
