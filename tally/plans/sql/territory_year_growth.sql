WITH per AS (
    SELECT t.name AS territory_name, CAST(year(h.order_date) AS INTEGER) AS order_year,
           CAST(SUM(h.subtotal) AS DECIMAL(29,4)) AS total_sales
    FROM order_header h JOIN territory t ON t.territory_id = h.territory_id
    GROUP BY ALL
)
SELECT a.territory_name, a.order_year, a.total_sales, b.total_sales AS prev_sales,
       CASE WHEN b.total_sales IS NULL OR b.total_sales = 0 THEN NULL
            ELSE CAST((a.total_sales - b.total_sales) AS DOUBLE) / CAST(b.total_sales AS DOUBLE) END AS growth
FROM per a LEFT JOIN per b ON b.territory_name = a.territory_name AND b.order_year = a.order_year - 1
