WITH member AS (SELECT DISTINCT sales_order_id, product_id FROM sales_order_detail),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM member),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.baskets AS orders_a, b.baskets AS orders_b
    FROM counted AS a JOIN counted AS b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
       pair_orders * (SELECT count(DISTINCT sales_order_id) FROM member) / (orders_a * orders_b) AS lift
FROM pairs
WHERE pair_orders >= 5
