WITH order_items AS (
    SELECT * EXCLUDE (items), unnest(items, recursive := true) FROM warehouse_orders
)
SELECT CAST(grouping(product_manufacture) + grouping(product_brand) AS INT) AS level,
       product_manufacture, product_brand, count(*) AS item_rows,
       count(*) FILTER (costed) AS costed_items,
       sum(extendedprice * (1 - discount)) FILTER (costed) AS revenue,
       sum(quantity * supplycost) FILTER (costed) AS cost,
       revenue - cost AS margin
FROM (SELECT *, extendedprice + discount + quantity + supplycost IS NOT NULL AS costed FROM order_items)
GROUP BY ROLLUP (product_manufacture, product_brand)
