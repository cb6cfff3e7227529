WITH seller AS (SELECT business_entity_id FROM sales_person SEMI JOIN person USING (business_entity_id))
SELECT DISTINCT sales_order_detail_id, sales_order_id,
       if(year(order_date) BETWEEN 2011 AND 2017, strftime(order_date, '%Y%m%d')::INT, -99) AS bk_date_key,
       if(customer_id IN (SELECT customer_id FROM sales_customer), customer_id, -99) AS customer_id,
       if(sales_person_id IN (FROM seller), sales_person_id, -99) AS sales_person_id,
       if(territory_id IN (SELECT territory_id FROM sales_territory), territory_id, -99) AS territory_id,
       if(ship_method_id IN (SELECT ship_method_id FROM ship_method), ship_method_id, -99) AS ship_method_id,
       if(product_id IN (SELECT product_id FROM product), product_id, -99) AS product_id,
       if(special_offer_id IN (SELECT special_offer_id FROM special_offer), special_offer_id, -99) AS special_offer_id,
       order_qty, line_total
FROM sales_order_detail LEFT JOIN sales_order_header USING (sales_order_id)
