WITH daily AS (
    SELECT line.modified_date::DATE AS date, coalesce(product_subcategory_id, -99) AS product_subcategory_id,
           count(*) AS lines, sum(order_qty) AS units, sum(line_total) AS sales
    FROM sales_order_detail AS line LEFT JOIN product USING (product_id)
    GROUP BY ALL
),
covered AS (SELECT *, date - unnest(range(28))::INT AS window_start FROM daily)
SELECT window_start, product_subcategory_id, sum(lines)::BIGINT AS line_cnt, sum(units)::BIGINT AS units,
       sum(sales) AS total_sales
FROM covered
WHERE dayname(window_start) = 'Sunday'
GROUP BY 1, 2
