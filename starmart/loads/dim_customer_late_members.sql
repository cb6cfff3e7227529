WITH account AS (SELECT *, least(greatest(year(modified_date) - 2014, 1), 3)::INT AS account_load FROM sales_customer),
ordered AS (
    SELECT customer_id, least(greatest(year(min(modified_date)) - 2014, 1), 3)::INT AS order_load
    FROM sales_order_header GROUP BY customer_id
)
SELECT customer_id, person_id, store_id, territory_id, least(account_load, order_load) AS first_load,
       CASE WHEN account_load IS NULL THEN 'placeholder'
            WHEN order_load < account_load THEN 'completed' ELSE 'regular' END AS state
FROM account FULL JOIN ordered USING (customer_id)
