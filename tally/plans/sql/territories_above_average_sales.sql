WITH per AS (
    SELECT t.name AS territory_name, SUM(h.subtotal) AS total_sales
    FROM order_header h JOIN territory t ON t.territory_id = h.territory_id
    GROUP BY t.name
), m AS (
    SELECT CAST(CAST(SUM(total_sales) * 10000 AS HUGEINT) // COUNT(*) AS DECIMAL(38,0)) / 10000 AS avg_sales FROM per
)
SELECT territory_name, CAST(total_sales AS DECIMAL(29,4)) AS total_sales, CAST(avg_sales AS DECIMAL(29,4)) AS avg_sales
FROM per, m WHERE total_sales > avg_sales
