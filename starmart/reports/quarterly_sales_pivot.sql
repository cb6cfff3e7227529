WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
)
SELECT territory_id, year(date)::INT AS year, name AS sales_territory, territory_group AS sales_group,
       sum(if(quarter(date) = 1, line_total, 0)) AS q1, sum(if(quarter(date) = 2, line_total, 0)) AS q2,
       sum(if(quarter(date) = 3, line_total, 0)) AS q3, sum(if(quarter(date) = 4, line_total, 0)) AS q4,
       sum(line_total) AS year_sales
FROM fact JOIN sales_territory USING (territory_id)
GROUP BY ALL
