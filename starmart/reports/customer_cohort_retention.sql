WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
joined AS (SELECT customer_id, date_trunc('month', min(date)) AS cohort FROM fact GROUP BY customer_id),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM joined)
SELECT strftime(cohort, '%Y%m')::INT AS cohort_month, date_diff('month', cohort, date)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(line_total) AS total_sales
FROM fact JOIN sized USING (customer_id)
GROUP BY 1, 2, 3
