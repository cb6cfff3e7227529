WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
priced AS (
    SELECT strftime(order_date, '%Y%m')::INT AS month_key,
           round(order_qty * unit_price * (1 - unit_price_discount), 4)::DECIMAL(19, 4) AS main,
           if(year(date) <= 2014,
              round(order_qty * unit_price * (1 + unit_price_discount), 4)::DECIMAL(19, 4), NULL) AS alt
    FROM fact
)
SELECT month_key, count(*) AS main_lines, count(alt) AS alt_lines, count(*) FILTER (main <> alt) AS differing_lines,
       sum(main) AS main_amount, coalesce(sum(alt), 0) AS alt_amount, sum(coalesce(alt, 0) - main) AS amount_difference
FROM priced
GROUP BY month_key
