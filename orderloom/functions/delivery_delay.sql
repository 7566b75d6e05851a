SELECT orderkey, l_linenumber,
       TRY_CAST(regexp_extract(l_commitdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE)
       - TRY_CAST(regexp_extract(l_receiptdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS delay
FROM dss_lineitem
