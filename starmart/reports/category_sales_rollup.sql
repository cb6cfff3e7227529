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
lines AS (SELECT *, year(date)::INT AS year FROM fact JOIN categorized USING (product_id))
SELECT year,
       ['subcategory', 'category', NULL, 'total'][grouping(product_category_id, product_subcategory_id) + 1] AS level,
       coalesce(product_subcategory_id, product_category_id, 0) AS member_id,
       coalesce(subcategory_name, category_name, 'All') AS member_name,
       count(DISTINCT sales_order_id) AS order_cnt, count(DISTINCT customer_id) AS customer_cnt,
       sum(order_qty)::BIGINT AS units, sum(line_total) AS total_sales
FROM lines
GROUP BY year, ROLLUP ((product_category_id, category_name), (product_subcategory_id, subcategory_name))
