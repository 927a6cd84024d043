WITH per AS (
    SELECT t.name AS territory_name, h.buyer_id, SUM(h.subtotal) AS total_sales
    FROM order_header h JOIN territory t ON t.territory_id = h.territory_id
    GROUP BY t.name, h.buyer_id
    QUALIFY ROW_NUMBER() OVER (PARTITION BY t.name ORDER BY SUM(h.subtotal) DESC, h.buyer_id) = 1
), names AS (
    SELECT b.buyer_id,
           CASE WHEN s.store_id IS NOT NULL THEN s.name
                WHEN p.person_id IS NOT NULL THEN COALESCE(p.first_name, '') || ' ' || COALESCE(p.last_name, '')
                ELSE ' ' END AS buyer_name
    FROM buyer b LEFT JOIN store s ON s.store_id = b.store_id LEFT JOIN person p ON p.person_id = b.person_id
)
SELECT per.territory_name, per.buyer_id, names.buyer_name, CAST(per.total_sales AS DECIMAL(29,4)) AS total_sales
FROM per LEFT JOIN names ON names.buyer_id = per.buyer_id
