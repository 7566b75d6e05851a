WITH marked AS (
    SELECT *, row_number() OVER timeline = 1 OR status IS DISTINCT FROM lag(status) OVER timeline AS opens
    FROM (SELECT DISTINCT * FROM purchase_orders)
    WINDOW timeline AS (PARTITION BY po ORDER BY modification_date, change_id)
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (opens) OVER timeline AS INT) AS period_no
    FROM marked
    WINDOW timeline AS (PARTITION BY po ORDER BY modification_date, change_id)
)
SELECT po, period_no, status, min(modification_date) AS valid_from,
       lead(min(modification_date)) OVER (PARTITION BY po ORDER BY period_no) AS valid_to,
       count(*) AS versions
FROM numbered
GROUP BY po, period_no, status
