WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
grid AS (SELECT territory_id, DATE '2011-01-01' + unnest(range(2557))::INT AS date FROM sales_territory)
SELECT grid.territory_id, grid.date,
       sum(if(fact.date = grid.date, line_total, 0)) AS day_sales,
       sum(if(fact.date > grid.date - 7, line_total, 0)) AS sales_7d,
       coalesce(sum(line_total), 0) AS sales_28d,
       count(DISTINCT customer_id) AS customers_28d
FROM grid
LEFT JOIN fact ON fact.territory_id = grid.territory_id AND fact.date BETWEEN grid.date - 27 AND grid.date
GROUP BY grid.territory_id, grid.date
