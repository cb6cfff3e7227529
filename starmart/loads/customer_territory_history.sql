WITH days AS (
    SELECT customer_id, order_date::DATE AS valid_from, territory_id
    FROM sales_order_header
    WHERE territory_id IS NOT NULL
    QUALIFY sales_order_id = max(sales_order_id) OVER (PARTITION BY customer_id, order_date::DATE)
),
moves AS (
    SELECT * FROM days
    QUALIFY territory_id IS DISTINCT FROM lag(territory_id) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, row_number() OVER timeline::INT AS version, territory_id, valid_from,
       lead(valid_from) OVER timeline AS valid_to, lead(valid_from) OVER timeline IS NULL AS is_current
FROM moves
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from)
