SELECT sales_order_id,
       row_number() OVER (PARTITION BY sales_order_id ORDER BY sales_order_detail_id) AS line_item,
       strftime(order_date, '%Y%m%d')::INT AS bk_date_key, online_order_flag, customer_id,
       coalesce(sales_person_id, -99) AS sales_person_id, territory_id, ship_method_id, product_id,
       special_offer_id, (ship_date::DATE - order_date::DATE)::INT AS days_to_ship,
       order_qty, unit_price, unit_price_discount,
       round(order_qty * unit_price * (1 - unit_price_discount), 4)::DECIMAL(19, 4) AS sub_total,
       line_total
FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
