WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
)
SELECT sales_order_id, strftime(order_date, '%Y%m%d')::INT AS bk_date_key, online_order_flag, customer_id,
       coalesce(sales_person_id, -99) AS sales_person_id, territory_id, ship_method_id, count(*) AS line_item_cnt,
       sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)::DECIMAL(19, 4)) AS total_amount
FROM fact
GROUP BY ALL
