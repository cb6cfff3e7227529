WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
)
SELECT 'sunday' AS week_system, year(date)::INT AS week_year,
       strftime(date, '%U')::INT + (dayofweek(date_trunc('year', date)) > 0)::INT AS week_no,
       count(DISTINCT sales_order_id) AS order_cnt, sum(line_total) AS total_sales
FROM fact GROUP BY ALL
UNION ALL
SELECT 'iso', isoyear(date)::INT, weekofyear(date)::INT, count(DISTINCT sales_order_id), sum(line_total)
FROM fact GROUP BY ALL
