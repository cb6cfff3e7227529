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
sold AS (
    SELECT year(date)::INT AS year, product_id, sum(order_qty)::BIGINT AS units, sum(line_total) AS total_sales
    FROM fact GROUP BY ALL
)
SELECT year, product_category_id,
       row_number() OVER (PARTITION BY year, product_category_id
                          ORDER BY total_sales DESC, product_id)::INT AS sales_rank,
       product_id, product_name, units, total_sales
FROM sold JOIN categorized USING (product_id)
QUALIFY sales_rank <= 10
