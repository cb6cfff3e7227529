WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
categorized AS (
    SELECT product_id, product.name AS product_name, product_subcategory_id, product_category_id,
           product_subcategory.name AS subcategory_name, product_category.name AS category_name
    FROM product
    JOIN product_subcategory USING (product_subcategory_id)
    JOIN product_category USING (product_category_id)
),
grid AS (SELECT product_id, unnest(range(2011, 2018))::INT AS year, product_category_id FROM categorized)
SELECT grid.*, max(date) FILTER (year(date) < grid.year) AS last_sold_date
FROM grid LEFT JOIN fact USING (product_id)
GROUP BY grid.product_id, grid.year, product_category_id
HAVING count(*) FILTER (year(date) = grid.year) = 0
