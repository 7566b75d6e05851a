WITH latest AS (
    SELECT * EXCLUDE (arrived_at)
    FROM purchase_orders
    QUALIFY row_number() OVER (PARTITION BY po ORDER BY modification_date DESC, change_id DESC) = 1
)
SELECT * FROM latest WHERE status IS DISTINCT FROM 'deleted'
