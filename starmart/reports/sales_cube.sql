WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
territory AS (
    SELECT *, coalesce(MAP {'US': 'United States', 'CA': 'Canada', 'FR': 'France', 'DE': 'Germany', 'AU': 'Australia',
                            'GB': 'Great Britain'}[country_region_code], 'Error') AS sales_country
    FROM sales_territory
),
lines AS (
    SELECT sales_order_id, line_total, sales_country AS country, if(online_order_flag, 'Online', 'Retail') AS way,
           strftime(date, '%Y') AS y, strftime(date, '%Y-%m') AS m, strftime(date, '%Y-%m-%d') AS d
    FROM fact JOIN territory USING (territory_id)
    WHERE online_order_flag IS NOT NULL
)
SELECT coalesce(country, 'All') AS sales_country, coalesce(way, 'All') AS channel, coalesce(d, m, y, 'All') AS period,
       count(DISTINCT sales_order_id) AS order_cnt, count(*) AS line_item_cnt, sum(line_total) AS total_sales
FROM lines
GROUP BY CUBE (country, way), ROLLUP (y, m, d)
HAVING count(*) > 0
