WITH RECURSIVE member AS MATERIALIZED (
    SELECT DISTINCT sales_order_id, product_subcategory_id AS item
    FROM sales_order_detail JOIN product USING (product_id)
    WHERE item IS NOT NULL
),
-- One row per frequent set and basket that contains it, starting from the empty set.
contained (sales_order_id, items, baskets) AS (
    SELECT sales_order_id, []::BIGINT[], count(*) OVER () FROM member GROUP BY sales_order_id
    UNION ALL
    SELECT sales_order_id, list_append(items, item), baskets
    FROM contained JOIN member USING (sales_order_id)
    WHERE len(items) = 0 OR item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item) >= greatest(10, (baskets + 199) // 200)
)
SELECT array_to_string(items, ',') AS subcategory_ids, len(items)::INT AS set_size, count(*) AS order_cnt
FROM contained
WHERE len(items) > 0
GROUP BY items
