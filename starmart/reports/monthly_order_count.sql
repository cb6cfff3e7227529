SELECT month(o_orderdate)::INT AS order_mnth, count(*) AS order_cnt
FROM orders
WHERE o_orderdate >= '1996-01-01' AND o_orderdate < '1997-01-01'
GROUP BY ALL
