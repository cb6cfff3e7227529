WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
territory AS (
    SELECT *, coalesce(MAP {'US': 'United States', 'CA': 'Canada', 'FR': 'France', 'DE': 'Germany', 'AU': 'Australia',
                            'GB': 'Great Britain'}[country_region_code], 'Error') AS sales_country
    FROM sales_territory
),
categorized AS (
    SELECT product_id, product.name AS product_name, product_subcategory_id, product_category_id,
           product_subcategory.name AS subcategory_name, product_category.name AS category_name
    FROM product
    JOIN product_subcategory USING (product_subcategory_id)
    JOIN product_category USING (product_category_id)
),
seller AS (
    SELECT business_entity_id AS sales_person_id, first_name || ' ' || last_name AS seller_name
    FROM person SEMI JOIN sales_person USING (business_entity_id)
),
buyer AS (
    SELECT customer_id, coalesce(store.name, first_name || ' ' || last_name) AS sold_to_cust
    FROM sales_customer
    LEFT JOIN person ON person.business_entity_id = person_id
    LEFT JOIN store ON store.business_entity_id = store_id
)
SELECT sales_order_id, row_number() OVER (PARTITION BY sales_order_id ORDER BY sales_order_detail_id) AS line_item,
       date, CASE online_order_flag WHEN true THEN 'Online' WHEN false THEN 'Retail' END AS channel, sales_country,
       sold_to_cust, if(sales_person_id IS NULL, 'No SalesPerson', seller_name) AS sales_person,
       ship_method.name AS ship_method, product_name, category_name AS product_category,
       special_offer.description AS special_offer_desc, order_qty, line_total, year(date)::INT AS year
FROM fact
LEFT JOIN territory USING (territory_id)
LEFT JOIN buyer USING (customer_id)
LEFT JOIN seller USING (sales_person_id)
LEFT JOIN ship_method USING (ship_method_id)
LEFT JOIN categorized USING (product_id)
LEFT JOIN special_offer USING (special_offer_id)
