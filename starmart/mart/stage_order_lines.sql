SELECT * FROM sales_order_detail
