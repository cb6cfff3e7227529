WITH gaps AS (
    SELECT customer_id, order_date::DATE AS date,
           order_date::DATE - lag(order_date::DATE) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM sales_order_header
),
spells AS (SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY date) AS spell FROM gaps)
SELECT customer_id, min(date) AS first_date, max(date) AS last_date, count(*) AS order_cnt
FROM spells
GROUP BY customer_id, spell
