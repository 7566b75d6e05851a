WITH headers AS (
    SELECT custkey, orderkey,
           TRY_CAST(regexp_extract(orderdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS orderdate,
           TRY_CAST(regexp_extract(totalprice, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS totalprice
    FROM dss_order
),
lines AS (
    SELECT orderkey, partkey,
           TRY_CAST(regexp_extract(l_linenumber, '^-?\d{1,12}$') AS BIGINT) AS linenumber,
           TRY_CAST(regexp_extract(l_quantity, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS quantity,
           TRY_CAST(regexp_extract(l_extendedprice, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS extendedprice
    FROM dss_lineitem
),
item_lists AS (
    SELECT orderkey,
           list(struct_pack(linenumber, partkey, quantity, extendedprice) ORDER BY
               linenumber NULLS FIRST, partkey NULLS FIRST, quantity NULLS FIRST,
               extendedprice NULLS FIRST) AS items
    FROM lines
    GROUP BY orderkey
)
SELECT custkey, CAST(date_trunc('month', orderdate) AS DATE) AS order_month,
       list(struct_pack(orderdate, orderkey, totalprice, items := coalesce(items, []))
            ORDER BY orderdate, orderkey, totalprice NULLS FIRST) AS orders
FROM headers LEFT JOIN item_lists USING (orderkey)
WHERE custkey IS NOT NULL AND orderdate IS NOT NULL
GROUP BY custkey, order_month
