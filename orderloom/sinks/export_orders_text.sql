WITH spread AS (
    SELECT * EXCLUDE (items), CAST(generate_subscripts(items, 1) - 1 AS INT) AS item_position,
           unnest(items) AS item
    FROM warehouse_orders
    UNION ALL
    SELECT * EXCLUDE (items), NULL, NULL FROM warehouse_orders WHERE len(items) = 0
)
SELECT * EXCLUDE (item), item.* FROM spread
