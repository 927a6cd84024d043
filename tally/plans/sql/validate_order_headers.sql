WITH h AS (
    SELECT o.*,
           EXISTS (SELECT 1 FROM buyer b WHERE b.buyer_id = o.buyer_id) AS buyer_ok,
           EXISTS (SELECT 1 FROM territory t WHERE t.territory_id = o.territory_id) AS territory_ok,
           EXISTS (SELECT 1 FROM seller s WHERE s.seller_id = o.seller_id) AS seller_ok
    FROM order_header o
)
SELECT DISTINCT order_id, rule FROM (
    SELECT order_id, 'unknown_buyer' AS rule FROM h WHERE NOT buyer_ok
    UNION ALL SELECT order_id, 'unknown_territory' FROM h WHERE NOT territory_ok
    UNION ALL SELECT order_id, 'unknown_seller' FROM h WHERE seller_id IS NOT NULL AND NOT seller_ok
    UNION ALL SELECT order_id, 'seller_mismatch' FROM h
        WHERE (online AND seller_id IS NOT NULL) OR (NOT online AND seller_id IS NULL)
    UNION ALL SELECT order_id, 'bad_dates' FROM h
        WHERE due_date < order_date OR (ship_date IS NOT NULL AND ship_date < order_date)
    UNION ALL SELECT order_id, 'negative_amount' FROM h
        WHERE subtotal < 0 OR tax_amount < 0 OR freight < 0
)
