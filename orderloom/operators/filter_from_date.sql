SELECT * EXCLUDE (arrived_at) FROM purchase_orders WHERE due_date >= TIMESTAMP '2024-07-01'
