SELECT 'product' AS table_name, 'duplicate_key' AS check_name, CAST(COUNT(*) AS BIGINT) AS bad_rows FROM product WHERE product_id IN (SELECT product_id FROM product GROUP BY product_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'product', 'null_key', CAST(COUNT(*) AS BIGINT) FROM product WHERE product_id IS NULL
UNION ALL
SELECT 'product_subcategory' AS table_name, 'duplicate_key' AS check_name, CAST(COUNT(*) AS BIGINT) AS bad_rows FROM product_subcategory WHERE subcategory_id IN (SELECT subcategory_id FROM product_subcategory GROUP BY subcategory_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'product_subcategory', 'null_key', CAST(COUNT(*) AS BIGINT) FROM product_subcategory WHERE subcategory_id IS NULL
UNION ALL
SELECT 'product_category' AS table_name, 'duplicate_key' AS check_name, CAST(COUNT(*) AS BIGINT) AS bad_rows FROM product_category WHERE category_id IN (SELECT category_id FROM product_category GROUP BY category_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'product_category', 'null_key', CAST(COUNT(*) AS BIGINT) FROM product_category WHERE category_id IS NULL
UNION ALL
SELECT 'territory' AS table_name, 'duplicate_key' AS check_name, CAST(COUNT(*) AS BIGINT) AS bad_rows FROM territory WHERE territory_id IN (SELECT territory_id FROM territory GROUP BY territory_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'territory', 'null_key', CAST(COUNT(*) AS BIGINT) FROM territory WHERE territory_id IS NULL
UNION ALL
SELECT 'seller' AS table_name, 'duplicate_key' AS check_name, CAST(COUNT(*) AS BIGINT) AS bad_rows FROM seller WHERE seller_id IN (SELECT seller_id FROM seller GROUP BY seller_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'seller', 'null_key', CAST(COUNT(*) AS BIGINT) FROM seller WHERE seller_id IS NULL
UNION ALL
SELECT 'buyer' AS table_name, 'duplicate_key' AS check_name, CAST(COUNT(*) AS BIGINT) AS bad_rows FROM buyer WHERE buyer_id IN (SELECT buyer_id FROM buyer GROUP BY buyer_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'buyer', 'null_key', CAST(COUNT(*) AS BIGINT) FROM buyer WHERE buyer_id IS NULL
UNION ALL
SELECT 'store' AS table_name, 'duplicate_key' AS check_name, CAST(COUNT(*) AS BIGINT) AS bad_rows FROM store WHERE store_id IN (SELECT store_id FROM store GROUP BY store_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'store', 'null_key', CAST(COUNT(*) AS BIGINT) FROM store WHERE store_id IS NULL
UNION ALL
SELECT 'person' AS table_name, 'duplicate_key' AS check_name, CAST(COUNT(*) AS BIGINT) AS bad_rows FROM person WHERE person_id IN (SELECT person_id FROM person GROUP BY person_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'person', 'null_key', CAST(COUNT(*) AS BIGINT) FROM person WHERE person_id IS NULL
UNION ALL
SELECT 'product', 'dangling:subcategory_id', CAST(COUNT(*) AS BIGINT) FROM product x WHERE x.subcategory_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_subcategory y WHERE y.subcategory_id = x.subcategory_id)
UNION ALL
SELECT 'product_subcategory', 'dangling:category_id', CAST(COUNT(*) AS BIGINT) FROM product_subcategory x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_category y WHERE y.category_id = x.category_id)
UNION ALL
SELECT 'buyer', 'dangling:person_id', CAST(COUNT(*) AS BIGINT) FROM buyer x WHERE x.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person y WHERE y.person_id = x.person_id)
UNION ALL
SELECT 'buyer', 'dangling:store_id', CAST(COUNT(*) AS BIGINT) FROM buyer x WHERE x.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store y WHERE y.store_id = x.store_id)
UNION ALL
SELECT 'buyer', 'dangling:territory_id', CAST(COUNT(*) AS BIGINT) FROM buyer x WHERE x.territory_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM territory y WHERE y.territory_id = x.territory_id)
UNION ALL
SELECT 'seller', 'dangling:territory_id', CAST(COUNT(*) AS BIGINT) FROM seller x WHERE x.territory_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM territory y WHERE y.territory_id = x.territory_id)
UNION ALL
SELECT 'seller', 'dangling:seller_id', CAST(COUNT(*) AS BIGINT) FROM seller x WHERE x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person y WHERE y.person_id = x.seller_id)
UNION ALL
SELECT 'store', 'dangling:seller_id', CAST(COUNT(*) AS BIGINT) FROM store x WHERE x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seller y WHERE y.seller_id = x.seller_id)
