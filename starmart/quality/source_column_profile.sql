WITH cells AS (
    SELECT 'sales_order_header' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_order_header)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_order_detail', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_order_detail)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
frequencies AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL),
names AS (
    SELECT 'sales_order_header' AS table_name, column_name FROM (DESCRIBE sales_order_header)
    UNION ALL SELECT 'sales_order_detail', column_name FROM (DESCRIBE sales_order_detail)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM names LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY 1, 2
