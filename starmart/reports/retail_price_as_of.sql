WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
retail AS (SELECT DISTINCT sales_order_detail_id, product_id, date, unit_price FROM fact WHERE NOT online_order_flag),
online AS (
    SELECT product_id, date AS online_date, max(unit_price) AS online_price
    FROM fact WHERE online_order_flag GROUP BY ALL
)
SELECT retail.*, online_date, online_price
FROM retail ASOF LEFT JOIN online ON online.product_id = retail.product_id AND retail.date >= online_date
