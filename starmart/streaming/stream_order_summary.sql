SELECT sales_order_id, count(*) AS line_item_cnt, sum(order_qty)::BIGINT AS units, sum(line_total) AS total_sales,
       min(modified_date) AS first_modified, max(modified_date) AS last_modified
FROM (SELECT DISTINCT * FROM sales_order_detail)
GROUP BY sales_order_id
