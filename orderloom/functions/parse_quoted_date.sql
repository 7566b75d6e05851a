SELECT orderkey, orderdate,
       TRY_CAST(regexp_extract(orderdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS order_day
FROM dss_order
