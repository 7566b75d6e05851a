WITH order_items AS (
    SELECT * EXCLUDE (items), unnest(items, recursive := true) FROM warehouse_orders
)
SELECT supplier_nation, customer_nation, count(*) AS item_rows,
       sum(extendedprice * (1 - discount)) AS revenue,
       avg(receiptdate - shipdate) AS mean_transit_days,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_nation) AS supply_share
FROM order_items
WHERE supplier_nation IS NOT NULL AND customer_nation IS NOT NULL
GROUP BY supplier_nation, customer_nation
