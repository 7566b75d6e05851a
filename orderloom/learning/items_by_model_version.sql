WITH dated AS (
    SELECT *,
        TRY_CAST(regexp_extract(l_commitdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS due,
        TRY_CAST(regexp_extract(l_receiptdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS came
    FROM dss_lineitem
),
placed AS (
    SELECT orderkey,
        min(TRY_CAST(regexp_extract(orderdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE)) AS day
    FROM dss_order GROUP BY orderkey
),
versions AS (
    SELECT model_day,
        (SELECT count(*) FROM dated WHERE due IS NOT NULL AND came < model_day) AS training_rows
    FROM (VALUES (DATE '2024-01-01'), (DATE '2024-07-01')) days (model_day)
)
SELECT orderkey, partkey, suppkey, l_linenumber, model_day, training_rows, came > due AS late
FROM dated JOIN placed USING (orderkey) ASOF JOIN versions ON day >= model_day
