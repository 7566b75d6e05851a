WITH charges AS (
    SELECT orderkey,
           TRY_CAST(regexp_extract(l_extendedprice, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(19, 2))
           * (1 - TRY_CAST(regexp_extract(l_discount, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(19, 2)))
           * (1 + TRY_CAST(regexp_extract(l_tax, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(19, 2))) AS charge
    FROM (SELECT DISTINCT * FROM dss_lineitem)
),
compared AS (
    SELECT orderkey,
           TRY_CAST(regexp_extract(totalprice, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(19, 2)) AS stated,
           (SELECT count(*) FROM charges c WHERE c.orderkey = o.orderkey) AS item_count,
           (SELECT coalesce(sum(charge), 0) FROM charges c WHERE c.orderkey = o.orderkey) AS charged
    FROM (SELECT DISTINCT * FROM dss_order) o
    WHERE orderkey NOT IN (SELECT orderkey FROM charges WHERE charge IS NULL)
)
SELECT orderkey, CAST(stated AS DOUBLE) AS totalprice, item_count,
       CAST(charged AS DOUBLE) AS items_total, CAST(stated - charged AS DOUBLE) AS difference
FROM compared
WHERE abs(stated - charged) > 0.01 * item_count
