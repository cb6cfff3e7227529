SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS order_cnt, sales_order_id, order_date,
       online_order_flag, territory_id, coalesce(sales_person_id, -99) AS sales_person_id
FROM sales_order_header
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, sales_order_id DESC) = 1
