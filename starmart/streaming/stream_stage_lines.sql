SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, unit_price,
       unit_price_discount, line_total,
       CASE WHEN order_qty <= 0 THEN 'bad_quantity'
            WHEN unit_price <= 0 THEN 'bad_price'
            WHEN unit_price_discount < 0 OR unit_price_discount > 1 THEN 'bad_discount' ELSE 'staged' END AS status
FROM sales_order_detail
