WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
totals AS (
    SELECT sales_order_id, year(date)::INT AS year, if(online_order_flag, 'Online', 'Retail') AS channel,
           sum(line_total) AS total_sales
    FROM fact WHERE online_order_flag IS NOT NULL GROUP BY ALL
),
quartiles AS (
    SELECT year, channel, list_sort(list(total_sales))[(count(*) + 3) // 4] AS q1,
           list_sort(list(total_sales))[(3 * count(*) + 3) // 4] AS q3
    FROM totals GROUP BY year, channel
)
SELECT totals.*, q1, q3, if(total_sales > q3, 'high', 'low') AS side
FROM totals JOIN quartiles USING (year, channel)
WHERE total_sales NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
