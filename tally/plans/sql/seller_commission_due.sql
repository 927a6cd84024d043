WITH per AS (
    SELECT seller_id, CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(SUM(subtotal) AS DECIMAL(29,4)) AS total_sales
    FROM order_header WHERE seller_id IS NOT NULL AND status NOT IN (4, 6)
    GROUP BY ALL
)
SELECT p.seller_id, p.order_year, p.total_sales, s.commission_pct,
       CAST(p.total_sales * s.commission_pct AS DECIMAL(38,8)) AS commission,
       COALESCE(s.sales_quota IS NOT NULL AND p.total_sales >= s.sales_quota, false) AS quota_met,
       CAST(CASE WHEN s.sales_quota IS NOT NULL AND p.total_sales >= s.sales_quota THEN s.bonus ELSE 0 END AS DECIMAL(19,4)) AS bonus_due,
       CAST(p.total_sales * s.commission_pct
            + CASE WHEN s.sales_quota IS NOT NULL AND p.total_sales >= s.sales_quota THEN s.bonus ELSE 0 END AS DECIMAL(38,8)) AS commission_due
FROM per p JOIN seller s ON s.seller_id = p.seller_id
