SELECT CAST(grouping(order_month, customer_region, mktsegment) AS INT) AS level,
       order_month, customer_region, mktsegment, count(*) AS order_rows,
       sum(totalprice) AS totalprice, CAST(sum(len(items)) AS BIGINT) AS item_rows,
       sum(list_sum(list_transform(items, lambda i: i.extendedprice * (1 - i.discount)))) AS revenue
FROM (SELECT *, CAST(date_trunc('month', orderdate) AS DATE) AS order_month FROM warehouse_orders)
GROUP BY CUBE (order_month, customer_region, mktsegment)
HAVING count(*) > 0
