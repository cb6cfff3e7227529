WITH RECURSIVE member AS (SELECT DISTINCT sales_order_id, product_id FROM sales_order_detail),
link AS MATERIALIZED (
    SELECT a.product_id AS sender, b.product_id AS receiver,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM member AS a JOIN member AS b ON a.sales_order_id = b.sales_order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
),
node AS MATERIALIZED (
    SELECT sender AS product_id, count(*) AS neighbour_cnt, count(*) OVER () AS n FROM link GROUP BY 1
),
scored (iteration, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM node
    UNION ALL
    SELECT iteration + 1, receiver, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scored JOIN link ON sender = product_id
    WHERE iteration < 10
    GROUP BY iteration, receiver, n
)
SELECT product_id, neighbour_cnt, score FROM scored JOIN node USING (product_id) WHERE iteration = 10
