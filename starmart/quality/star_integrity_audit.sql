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
seller AS (SELECT business_entity_id FROM sales_person SEMI JOIN person USING (business_entity_id)),
tested (dimension, line_total, key, found) AS (
    SELECT 'product', line_total, product_id, product_id IN (SELECT product_id FROM categorized) FROM fact
    UNION ALL SELECT 'customer', line_total, customer_id,
                     customer_id IN (SELECT customer_id FROM sales_customer) FROM fact
    UNION ALL SELECT 'sales_person', line_total, sales_person_id,
                     sales_person_id IS NULL OR sales_person_id IN (FROM seller) FROM fact
    UNION ALL SELECT 'territory', line_total, territory_id,
                     territory_id IN (SELECT territory_id FROM sales_territory) FROM fact
    UNION ALL SELECT 'ship_method', line_total, ship_method_id,
                     ship_method_id IN (SELECT ship_method_id FROM ship_method) FROM fact
    UNION ALL SELECT 'special_offer', line_total, special_offer_id,
                     special_offer_id IN (SELECT special_offer_id FROM special_offer) FROM fact
    UNION ALL SELECT 'channel', line_total, NULL, online_order_flag IS NOT NULL FROM fact
),
names (dimension) AS (
    VALUES ('product'), ('customer'), ('sales_person'), ('territory'), ('ship_method'), ('special_offer'), ('channel')
)
SELECT dimension, count(line_total) AS fact_lines, count(line_total) FILTER (found IS NOT TRUE) AS unmatched_lines,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS unmatched_keys,
       coalesce(sum(line_total) FILTER (found IS NOT TRUE), 0) AS unmatched_sales
FROM names LEFT JOIN tested USING (dimension)
GROUP BY dimension
