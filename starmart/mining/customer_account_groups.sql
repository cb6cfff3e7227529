WITH RECURSIVE tie AS (
    SELECT customer_id, 'person ' || person_id AS party FROM sales_customer WHERE person_id IS NOT NULL
    UNION ALL SELECT customer_id, 'store ' || store_id FROM sales_customer WHERE store_id IS NOT NULL
),
reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM sales_customer
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN tie AS a ON a.customer_id = other JOIN tie AS b ON b.party = a.party
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
