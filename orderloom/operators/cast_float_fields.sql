SELECT * REPLACE (
    CAST(orderkey AS DOUBLE) AS orderkey,
    TRY_CAST(regexp_extract(totalprice, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS totalprice
)
FROM dss_order
