SELECT * REPLACE (
    strftime(created_date, '%Y-%m-%d %H:%M:%S.%f') AS created_date,
    strftime(modification_date, '%Y-%m-%d %H:%M:%S.%f') AS modification_date,
    strftime(due_date, '%Y-%m-%d %H:%M:%S.%f') AS due_date,
    strftime(arrived_at, '%Y-%m-%d %H:%M:%S.%f') AS arrived_at
)
FROM purchase_orders
