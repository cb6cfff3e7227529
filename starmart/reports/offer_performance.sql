WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
)
SELECT special_offer_id, description AS special_offer_desc, count(sales_order_id) AS line_cnt,
       count(DISTINCT sales_order_id) AS order_cnt, count(DISTINCT customer_id) AS customer_cnt,
       coalesce(sum(order_qty * unit_price), 0) AS gross_sales, coalesce(sum(line_total), 0) AS net_sales,
       coalesce(sum(order_qty * unit_price - line_total), 0) AS discount_given
FROM special_offer LEFT JOIN fact USING (special_offer_id)
GROUP BY 1, 2
