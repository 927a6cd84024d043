WITH o AS (
    SELECT t.name AS territory_name, h.seller_id, h.subtotal
    FROM order_header h JOIN territory t ON t.territory_id = h.territory_id
), tot AS (
    SELECT territory_name, SUM(subtotal) AS territory_total FROM o GROUP BY territory_name
)
SELECT o.territory_name, o.seller_id, CAST(SUM(o.subtotal) AS DECIMAL(29,4)) AS seller_sales,
       CAST(tot.territory_total AS DECIMAL(29,4)) AS territory_total,
       CASE WHEN tot.territory_total = 0 THEN NULL
            ELSE CAST(SUM(o.subtotal) AS DOUBLE) / CAST(tot.territory_total AS DOUBLE) END AS share
FROM o JOIN tot ON tot.territory_name = o.territory_name
WHERE o.seller_id IS NOT NULL
GROUP BY o.territory_name, o.seller_id, tot.territory_total
