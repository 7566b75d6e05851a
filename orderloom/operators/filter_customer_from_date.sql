SELECT * EXCLUDE (arrived_at)
FROM purchase_orders
WHERE customer_id = 3 AND due_date >= TIMESTAMP '2024-07-01'
