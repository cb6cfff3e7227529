WITH fact AS (
    SELECT line.*, order_date, customer_id,
           least(greatest(year(greatest(line.modified_date, header.modified_date)) - 2014, 1), 3)::INT AS load_no
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
months AS (SELECT *, strftime(order_date, '%Y%m')::INT AS month_key, order_date >= '2016-12-01' AS rebuilt FROM fact)
SELECT month_key, count(*) AS line_cnt, sum(line_total) AS total_sales, rebuilt
FROM months
WHERE rebuilt OR load_no <= 2
GROUP BY ALL
