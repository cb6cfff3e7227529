SELECT DISTINCT online_order_flag, if(online_order_flag IS FALSE, 'Retail', 'Online') AS channel
FROM sales_order_header
