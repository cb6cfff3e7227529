SELECT product_id AS bk_product_id, c.product_category_id, c.name AS product_category,
       s.product_subcategory_id, s.name AS product_sub_category, product_id, p.name AS product_name,
       product_number, if(p.product_subcategory_id IS NULL, 'Y', 'N') AS orphan_products
FROM product AS p
JOIN product_subcategory AS s ON s.product_subcategory_id = p.product_subcategory_id
JOIN product_category AS c ON c.product_category_id = s.product_category_id
