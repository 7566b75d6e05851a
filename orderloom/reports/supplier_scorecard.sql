WITH order_items AS (
    SELECT * EXCLUDE (items), unnest(items, recursive := true) FROM warehouse_orders
),
scores AS (
    SELECT supplier_region, supplier_nation, supplier_name, count(DISTINCT orderkey) AS order_count,
           count(*) AS item_rows, count(*) FILTER (returnflag = 'R') AS returned_items,
           sum(extendedprice * (1 - discount)) AS revenue,
           count(*) FILTER (delay < 0) / nullif(count(delay), 0) AS late_share
    FROM order_items
    WHERE supplier_name IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN late_share IS NOT NULL
            THEN rank() OVER (PARTITION BY supplier_region ORDER BY late_share NULLS LAST)
       END AS region_rank
FROM scores
