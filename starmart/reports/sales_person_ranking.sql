WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
sold AS (
    SELECT year(date)::INT AS year, sales_person_id, first_name || ' ' || last_name AS sales_person,
           count(DISTINCT sales_order_id) AS order_cnt, sum(line_total) AS total_sales
    FROM fact JOIN person ON business_entity_id = sales_person_id
    WHERE sales_person_id IN (SELECT business_entity_id FROM sales_person)
    GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY total_sales DESC) AS sales_rank FROM sold)
SELECT cur.*, prev.sales_rank AS prior_rank
FROM ranked AS cur
LEFT JOIN ranked AS prev ON prev.sales_person_id = cur.sales_person_id AND prev.year = cur.year - 1
