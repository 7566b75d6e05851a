WITH days AS (
    SELECT DISTINCT custkey,
           TRY_CAST(regexp_extract(orderdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS order_day
    FROM dss_order
    WHERE order_day IS NOT NULL
),
gaps AS (
    SELECT *, order_day - lag(order_day) OVER (PARTITION BY custkey ORDER BY order_day) AS gap
    FROM days
)
SELECT custkey, count(order_day) AS order_days, min(order_day) AS first_order,
       max(order_day) AS last_order, avg(gap) AS mean_gap, max(gap) AS longest_gap,
       (SELECT max(order_day) FROM days) - max(order_day) AS silent_days
FROM (SELECT DISTINCT custkey FROM dss_customer) LEFT JOIN gaps USING (custkey)
GROUP BY custkey
