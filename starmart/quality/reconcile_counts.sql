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
matched AS (SELECT * FROM sales_order_detail SEMI JOIN sales_order_header USING (sales_order_id)),
steps (step, rows_before, rows_after) AS (
    SELECT 'dim_product', (SELECT count(*) FROM product), (SELECT count(*) FROM categorized)
    UNION ALL SELECT 'dim_customer', count(*), count(*) FROM sales_customer
    UNION ALL SELECT 'dim_sales_person', count(*), count(person_type) + 1
              FROM sales_person LEFT JOIN person USING (business_entity_id)
    UNION ALL SELECT 'dim_special_offer', count(*), count(*) FROM special_offer
    UNION ALL SELECT 'header_match', (SELECT count(*) FROM sales_order_detail), (SELECT count(*) FROM matched)
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM matched), (SELECT count(*) FROM fact)
    UNION ALL SELECT 'fact_sales_summary', (SELECT count(*) FROM sales_order_header), count(DISTINCT sales_order_id)
              FROM fact
    UNION ALL SELECT 'sales_by_order', count(DISTINCT sales_order_id),
                     count(DISTINCT sales_order_id) FILTER (online_order_flag IS NOT NULL AND name IS NOT NULL)
              FROM fact LEFT JOIN sales_territory USING (territory_id)
)
SELECT *, rows_before - rows_after AS rows_lost FROM steps
