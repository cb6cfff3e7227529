WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
party AS (
    SELECT customer_id, (name IS NOT NULL)::INT AS store_flag, if(name IS NULL, person_id, store_id) AS sold_to_id
    FROM sales_customer LEFT JOIN store ON store_id = business_entity_id
),
lines AS (
    SELECT *, date - lag(date) OVER (PARTITION BY store_flag, sold_to_id ORDER BY date) AS gap
    FROM fact JOIN party USING (customer_id)
    WHERE sold_to_id IS NOT NULL
)
SELECT store_flag, sold_to_id, count(DISTINCT customer_id) AS account_cnt, count(DISTINCT sales_order_id) AS order_cnt,
       sum(line_total) AS total_sales, min(date) AS first_date, max(date) AS last_date,
       nullif(max(gap), 0)::INT AS longest_gap_days
FROM lines
GROUP BY store_flag, sold_to_id
