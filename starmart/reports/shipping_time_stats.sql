WITH timed AS (
    SELECT ship_method_id, year(order_date)::INT AS year, (ship_date::DATE - order_date::DATE)::INT AS days
    FROM sales_order_header
),
grouped AS (
    SELECT ship_method_id, year, count(*) AS order_cnt, count(*) FILTER (days IS NULL) AS unshipped_cnt,
           count(*) FILTER (days < 0) AS negative_cnt, list(days ORDER BY days) FILTER (days >= 0) AS measured
    FROM timed GROUP BY 1, 2
)
SELECT * EXCLUDE (measured), list_avg(measured) AS mean_days, measured[(len(measured) + 1) // 2] AS median_days,
       measured[(9 * len(measured) + 9) // 10] AS p90_days, measured[-1] AS max_days
FROM grouped
