-- A seller's products as one list, held against the list that each category needs.
SELECT category_name, seller_id
FROM (
    SELECT seller_id, list(DISTINCT product_id) AS has
    FROM order_line SEMI JOIN product USING (product_id) JOIN order_header USING (order_id)
    GROUP BY seller_id
), (
    SELECT c.name AS category_name, list(product_id) AS needs
    FROM product_category c, product_subcategory s, product p
    WHERE s.category_id = c.category_id AND p.subcategory_id = s.subcategory_id
    GROUP BY c.name
)
WHERE seller_id IS NOT NULL AND list_has_all(has, needs)
