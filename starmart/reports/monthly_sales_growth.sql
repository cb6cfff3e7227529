WITH fact AS (
    SELECT line.*, header.* EXCLUDE (sales_order_id, modified_date), order_date::DATE AS date
    FROM sales_order_detail AS line JOIN sales_order_header AS header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
),
sold AS (
    SELECT product_subcategory_id, strftime(order_date, '%Y%m')::INT AS month_key, sum(line_total) AS sales
    FROM fact JOIN product USING (product_id) GROUP BY ALL
),
grid AS (
    SELECT product_subcategory_id, (201101 + step // 12 * 100 + step % 12)::INT AS month_key
    FROM (SELECT product_subcategory_id, unnest(range(84)) AS step FROM product_subcategory)
),
months AS (
    SELECT product_subcategory_id, month_key, coalesce(sales, 0) AS total_sales
    FROM grid LEFT JOIN sold USING (product_subcategory_id, month_key)
)
SELECT cur.*,
       sum(cur.total_sales) OVER (PARTITION BY cur.product_subcategory_id, cur.month_key // 100
                                  ORDER BY cur.month_key) AS ytd_sales,
       prev.total_sales AS prior_year_sales,
       if(prev.total_sales > 0, (cur.total_sales - prev.total_sales) / prev.total_sales, NULL) AS growth
FROM months AS cur
LEFT JOIN months AS prev
  ON prev.product_subcategory_id = cur.product_subcategory_id AND prev.month_key = cur.month_key - 100
