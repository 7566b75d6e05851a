WITH old_facts AS (
    SELECT orderkey, orderdate, totalprice, orderpriority FROM warehouse_orders
),
new_facts AS (
    SELECT CAST(orderkey AS DOUBLE) AS orderkey,
           TRY_CAST(regexp_extract(orderdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE),
           TRY_CAST(regexp_extract(totalprice, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE),
           orderpriority
    FROM dss_order
),
one_sided AS (
    (FROM old_facts EXCEPT FROM new_facts) UNION ALL (FROM new_facts EXCEPT FROM old_facts)
)
SELECT orderkey,
       CASE WHEN o.n IS NULL THEN 'added'
            WHEN n.n IS NULL THEN 'removed'
            WHEN orderkey IN (SELECT orderkey FROM one_sided) THEN 'amended'
            ELSE 'same' END AS change,
       coalesce(o.n, 0) AS old_rows, coalesce(n.n, 0) AS new_rows
FROM (SELECT orderkey, count(*) AS n FROM old_facts GROUP BY ALL) o
FULL JOIN (SELECT orderkey, count(*) AS n FROM new_facts GROUP BY ALL) n USING (orderkey)
