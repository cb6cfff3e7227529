WITH account AS (SELECT *, least(greatest(year(modified_date) - 2014, 1), 3)::INT AS load_no FROM sales_customer)
SELECT customer_id, row_number() OVER (ORDER BY load_no, customer_id) AS customer_key, load_no FROM account
