SELECT sales_order_id, sales_order_detail_id, order_date, line_total,
       CASE WHEN order_date IS NULL THEN 'no_header'
            WHEN year(order_date) NOT BETWEEN 2011 AND 2017 THEN 'outside_calendar'
            WHEN order_date <> order_date::DATE THEN 'time_of_day' END AS reason
FROM sales_order_detail LEFT JOIN sales_order_header USING (sales_order_id)
WHERE reason IS NOT NULL
