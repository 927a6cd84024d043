SELECT b.buyer_id,
       CASE WHEN s.store_id IS NOT NULL THEN 'store' WHEN p.person_id IS NOT NULL THEN 'person' ELSE 'unknown' END AS buyer_type,
       CASE WHEN s.store_id IS NOT NULL THEN s.name
            WHEN p.person_id IS NOT NULL THEN COALESCE(p.first_name, '') || ' ' || COALESCE(p.last_name, '')
            ELSE ' ' END AS display_name
FROM buyer b LEFT JOIN store s ON s.store_id = b.store_id
LEFT JOIN person p ON p.person_id = b.person_id
