WITH order_items AS (
    SELECT * EXCLUDE (items), unnest(items, recursive := true) FROM warehouse_orders
)
SELECT mktsegment, CAST(ceil(greatest(-delay, 0) / 7) AS BIGINT) AS weeks_late,
       count(*) AS item_rows, count(*) FILTER (returnflag = 'R') AS returned_items,
       returned_items / item_rows AS return_rate
FROM order_items
WHERE delay IS NOT NULL AND returnflag IN ('R', 'A')
GROUP BY mktsegment, weeks_late
