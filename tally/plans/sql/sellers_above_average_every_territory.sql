SELECT t.name AS territory_name, seller_id,
       any_value((SELECT coalesce(first_name, '') || ' ' || coalesce(last_name, '') FROM person WHERE person_id = h.seller_id)) AS seller_name,
       CAST(sum(subtotal) AS DECIMAL(29,4)) AS total_sales,
       CAST(CAST(CAST(sum(sum(subtotal)) OVER peers * 10000 AS HUGEINT) // count(*) OVER peers AS DECIMAL(38,0)) / 10000 AS DECIMAL(29,4)) AS avg_sales
FROM territory t JOIN order_header h ON h.territory_id = t.territory_id AND seller_id IS NOT NULL
GROUP BY t.name, seller_id
WINDOW peers AS (PARTITION BY t.name)
QUALIFY total_sales > avg_sales AND seller_id IN (FROM seller SELECT seller_id) AND seller_id IN (FROM person SELECT person_id)
