SELECT * EXCLUDE (items), len(items) AS item_count FROM warehouse_orders
