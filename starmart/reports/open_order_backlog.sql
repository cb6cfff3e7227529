WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
placed AS (
    SELECT sales_order_id, ship_method_id, date, coalesce(ship_date::DATE, DATE '9999-12-31') AS shipped,
           sum(line_total) AS value
    FROM fact GROUP BY ALL
),
grid AS (SELECT ship_method_id, DATE '2011-01-01' + unnest(range(2557))::INT AS date FROM ship_method)
SELECT grid.ship_method_id, grid.date, count(sales_order_id) AS open_orders, coalesce(sum(value), 0) AS open_value
FROM grid
LEFT JOIN placed ON placed.ship_method_id = grid.ship_method_id AND placed.date <= grid.date AND grid.date < shipped
GROUP BY 1, 2
