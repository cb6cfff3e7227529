WITH days AS (
    SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT year(order_date) AS year FROM sales_order_header)
)
SELECT strftime(date, '%Y%m%d')::INT AS bk_date_key, date, day(date)::INT AS day_of_month, dayname(date) AS day_name,
       count(*) FILTER (dayofyear(date) = 1 OR dayofweek(date) = 0)
           OVER (PARTITION BY year(date) ORDER BY date)::INT AS week_of_year,
       weekofyear(date)::INT AS iso_week, dayofweek(date)::INT + 1 AS day_of_week, month(date)::INT AS month,
       monthname(date) AS month_name, strftime(date, '%b') AS month_abbrev, quarter(date)::INT AS quarter,
       'Q' || quarter(date) AS qtr, year(date)::INT AS year, date_trunc('month', date)::DATE AS first_of_month,
       max(date) OVER (PARTITION BY year(date)) AS last_of_year, dayofyear(date)::INT AS day_of_year
FROM days
