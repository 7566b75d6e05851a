WITH order_items AS (
    SELECT * EXCLUDE (items), unnest(items, recursive := true) FROM warehouse_orders
),
products AS (
    SELECT customer_region, CAST(date_trunc('quarter', orderdate) AS DATE) AS order_quarter,
           product_name, count(DISTINCT orderkey) AS order_count, sum(quantity) AS quantity
    FROM order_items
    WHERE customer_region IS NOT NULL AND orderdate IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL
)
SELECT customer_region, order_quarter, CAST(row_number() OVER popularity AS INT) AS position,
       product_name, order_count, quantity
FROM products
WINDOW popularity AS (
    PARTITION BY customer_region, order_quarter ORDER BY order_count DESC, product_name)
QUALIFY position <= 10
