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
seller AS (
    SELECT business_entity_id FROM sales_person SEMI JOIN person USING (business_entity_id)
    UNION ALL SELECT -99
),
flag AS (SELECT DISTINCT online_order_flag FROM sales_order_header)
SELECT 'stg' AS layer, 'sales_order_header' AS object_name, count(*) AS row_count FROM sales_order_header
UNION ALL SELECT 'stg', 'sales_order_detail', count(*) FROM sales_order_detail
UNION ALL SELECT 'stg', 'sales_customer', count(*) FROM sales_customer
UNION ALL SELECT 'stg', 'person', count(*) FROM person
UNION ALL SELECT 'stg', 'store', count(*) FROM store
UNION ALL SELECT 'stg', 'product', count(*) FROM product
UNION ALL SELECT 'stg', 'product_subcategory', count(*) FROM product_subcategory
UNION ALL SELECT 'stg', 'product_category', count(*) FROM product_category
UNION ALL SELECT 'stg', 'sales_territory', count(*) FROM sales_territory
UNION ALL SELECT 'stg', 'ship_method', count(*) FROM ship_method
UNION ALL SELECT 'stg', 'special_offer', count(*) FROM special_offer
UNION ALL SELECT 'stg', 'sales_person', count(*) FROM seller
UNION ALL SELECT 'stg', 'channel', count(*) FROM flag
UNION ALL SELECT 'dim', 'calendar', count(*) FROM range(2557)
UNION ALL SELECT 'vw', 'dim_calendar', count(*) FROM range(2557)
UNION ALL SELECT 'vw', 'dim_product', count(*) FROM categorized
UNION ALL SELECT 'vw', 'dim_customer', count(*) FROM sales_customer
UNION ALL SELECT 'vw', 'dim_sales_person', count(*) FROM seller
UNION ALL SELECT 'vw', 'dim_sales_territory', count(*) FROM sales_territory
UNION ALL SELECT 'vw', 'dim_channel', count(*) FROM flag
UNION ALL SELECT 'vw', 'dim_ship_method', count(*) FROM ship_method
UNION ALL SELECT 'vw', 'dim_special_offer', count(*) FROM special_offer
UNION ALL SELECT 'vw', 'fact_sales', count(*) FROM fact
UNION ALL SELECT 'vw', 'fact_sales_summary', count(*) FROM (SELECT DISTINCT sales_order_id FROM fact)
