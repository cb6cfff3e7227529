SELECT product_id AS k_prod, product_category_id AS k_cat, product_category.name AS category_name,
       description AS category_desc, product.*
FROM product_category RIGHT JOIN product ON product_category_id = product_id
