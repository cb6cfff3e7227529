WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
sold AS (SELECT product_id, sum(line_total) AS total_sales FROM fact GROUP BY ALL HAVING total_sales > 0),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(total_sales) OVER best_first AS through,
           sum(total_sales) OVER () AS overall
    FROM sold
    WINDOW best_first AS (ORDER BY total_sales DESC, product_id)
)
SELECT product_id, total_sales, sales_rank, through / overall AS cumulative_share,
       CASE WHEN through - total_sales < 0.80 * overall THEN 'A'
            WHEN through - total_sales < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
