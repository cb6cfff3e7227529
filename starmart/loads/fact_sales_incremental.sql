WITH fact AS (
    SELECT line.*, order_date, customer_id,
           least(greatest(year(greatest(line.modified_date, header.modified_date)) - 2014, 1), 3)::INT AS load_no
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
)
SELECT sales_order_id, sales_order_detail_id, strftime(order_date, '%Y%m%d')::INT AS bk_date_key, customer_id,
       product_id, order_qty, round(order_qty * unit_price * (1 - unit_price_discount), 4)::DECIMAL(19, 4) AS sub_total,
       line_total, load_no
FROM fact
