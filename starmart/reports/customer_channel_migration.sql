WITH states AS (
    SELECT customer_id, year(order_date)::INT AS y,
           CASE WHEN bool_and(online_order_flag) THEN 'Online'
                WHEN bool_or(online_order_flag) THEN 'Both' ELSE 'Retail' END AS state
    FROM sales_order_header WHERE online_order_flag IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(cur.y, prev.y + 1) AS year, coalesce(prev.state, 'None') AS from_state,
       coalesce(cur.state, 'None') AS to_state, count(*) AS customer_cnt
FROM states AS prev FULL JOIN states AS cur ON cur.customer_id = prev.customer_id AND cur.y = prev.y + 1
WHERE year BETWEEN 2012 AND 2017
GROUP BY ALL
