WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
sums AS (
    SELECT product_subcategory_id, if(online_order_flag, 'Online', 'Retail') AS channel, count(*) AS n,
           sum(unit_price_discount) AS x, sum(order_qty)::BIGINT AS y,
           sum(unit_price_discount * unit_price_discount) AS xx, sum(unit_price_discount * order_qty) AS xy
    FROM fact JOIN product USING (product_id) JOIN product_subcategory USING (product_subcategory_id)
    WHERE order_qty > 0 AND unit_price_discount BETWEEN 0 AND 1 AND online_order_flag IS NOT NULL
    GROUP BY 1, 2
),
fitted AS (SELECT *, (n * xy - x * y) / nullif(n * xx - x * x, 0) AS slope FROM sums)
SELECT product_subcategory_id, channel, n AS line_cnt, (y - slope * x) / n AS base_qty,
       (y - slope * x) / n + 0.2 * slope AS qty_at_20_pct
FROM fitted
