WITH good_orders AS (
    SELECT orderkey, custkey, orderstatus, TRY_CAST(o.totalprice AS DOUBLE) AS totalprice,
           TRY_CAST(regexp_extract(o.orderdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS orderdate,
           orderpriority, TRY_CAST(o.shippriority AS BIGINT) AS shippriority
    FROM dss_order o
    WHERE TRY_CAST(regexp_extract(o.orderdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) IS NOT NULL
      AND coalesce(o.totalprice, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
      AND coalesce(o.shippriority, '') SIMILAR TO '(-?\d{1,12})?'
),
good_items AS (
    SELECT orderkey, partkey, suppkey,
           TRY_CAST(l_linenumber AS BIGINT) AS linenumber,
           TRY_CAST(l_quantity AS DOUBLE) AS quantity,
           TRY_CAST(l_extendedprice AS DOUBLE) AS extendedprice,
           TRY_CAST(l_discount AS DOUBLE) AS discount,
           TRY_CAST(l_tax AS DOUBLE) AS tax,
           l_returnflag AS returnflag, l_linestatus AS linestatus,
           TRY_CAST(regexp_extract(l_shipdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS shipdate,
           TRY_CAST(regexp_extract(l_commitdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS commitdate,
           TRY_CAST(regexp_extract(l_receiptdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS receiptdate,
           commitdate - receiptdate AS delay,
           l_shipinstruct AS shipinstruct, l_shipmode AS shipmode
    FROM dss_lineitem
    WHERE shipdate IS NOT NULL AND delay IS NOT NULL
      AND coalesce(l_linenumber, '') SIMILAR TO '(-?\d{1,12})?'
      AND coalesce(l_quantity, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
      AND coalesce(l_extendedprice, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
      AND coalesce(l_discount, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
      AND coalesce(l_tax, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
),
loaded AS (
    SELECT *, (SELECT count(*) FROM good_items i WHERE i.orderkey = o.orderkey) AS item_count
    FROM good_orders o
)
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month,
       CASE WHEN orderdate < DATE '2024-01-01' THEN 1 ELSE 2 END AS loaded_by_run,
       count(*) AS order_rows, CAST(sum(item_count) AS BIGINT) AS item_rows
FROM loaded
GROUP BY ALL
