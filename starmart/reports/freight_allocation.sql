WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
weighted AS (
    SELECT sales_order_id, product_id, (freight * 10000)::HUGEINT AS units,
           row_number() OVER (PARTITION BY sales_order_id ORDER BY sales_order_detail_id) AS line_item,
           if(max(order_qty) OVER (PARTITION BY sales_order_id) > 0, greatest(order_qty, 0), 1) AS weight
    FROM fact
),
summed AS (
    SELECT *, sum(weight) OVER (PARTITION BY sales_order_id ORDER BY line_item) AS part,
           sum(weight) OVER (PARTITION BY sales_order_id) AS whole
    FROM weighted
),
shares AS (
    SELECT *, sign(units) * (abs(units) * part // whole + (abs(units) * part % whole * 2 >= whole)::INT) AS through
    FROM summed
)
SELECT sales_order_id, line_item, product_id,
       ((through - lag(through, 1, 0) OVER (PARTITION BY sales_order_id ORDER BY line_item))::DECIMAL(20, 0)
           * 0.0001)::DECIMAL(19, 4) AS line_freight
FROM shares
