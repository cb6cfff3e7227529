WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
territory AS (
    SELECT *, coalesce(MAP {'US': 'United States', 'CA': 'Canada', 'FR': 'France', 'DE': 'Germany', 'AU': 'Australia',
                            'GB': 'Great Britain'}[country_region_code], 'Error') AS sales_country
    FROM sales_territory
)
SELECT sales_order_id, year(date)::INT AS year, 'Q' || quarter(date) AS qtr, quarter(date)::INT AS quarter, date,
       month(date)::INT AS month, monthname(date) AS month_name, sales_country,
       if(online_order_flag, 'Online', 'Retail') AS channel, count(*) AS line_item_cnt, sum(line_total) AS total_sales
FROM fact JOIN territory USING (territory_id)
WHERE online_order_flag IS NOT NULL
GROUP BY ALL
ORDER BY sales_order_id
