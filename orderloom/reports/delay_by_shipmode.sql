WITH order_items AS (
    SELECT * EXCLUDE (items), unnest(items, recursive := true) FROM warehouse_orders
)
SELECT shipmode, orderpriority, count(*) AS item_rows, count(*) FILTER (delay < 0) AS late_items,
       late_items / item_rows AS late_share, avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(item_rows + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(item_rows + 9) // 10] AS p10_delay,
       min(delay) AS worst_delay
FROM order_items
WHERE delay IS NOT NULL
GROUP BY shipmode, orderpriority
