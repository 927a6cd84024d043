SELECT p.product_id, p.name AS product_name, p.list_price, p.subcategory_id, s.name AS subcategory_name,
       c.category_id, c.name AS category_name
FROM product p JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
JOIN product_category c ON c.category_id = s.category_id
