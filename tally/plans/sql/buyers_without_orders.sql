SELECT buyer_id, store_id, person_id, territory_id FROM buyer b
WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.buyer_id = b.buyer_id)
