WITH verdicts AS (
    SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, customer_region,
           len(items) > 0 AND len(list_filter(items, lambda i: i.delay IS NULL)) = 0 AS judged,
           len(list_filter(items, lambda i: i.delay < 0)) AS late,
           len(list_filter(items, lambda i: i.returnflag = 'R')) AS returned
    FROM warehouse_orders
)
SELECT order_month, customer_region, count(*) AS order_rows,
       count(*) FILTER (judged) AS judged_orders,
       count(*) FILTER (judged AND late = 0) AS on_time_orders,
       count(*) FILTER (judged AND late = 0 AND returned = 0) AS clean_orders,
       clean_orders / nullif(judged_orders, 0) AS clean_share
FROM verdicts
GROUP BY order_month, customer_region
