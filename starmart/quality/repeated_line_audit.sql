SELECT sales_order_detail_id, min(sales_order_id) AS sales_order_id, min(product_id) AS product_id,
       count(*) AS copies, sum(line_total) - min(line_total) AS overstated_sales
FROM sales_order_detail
GROUP BY 1
HAVING copies > 1
