WITH deliveries AS (
    SELECT suppkey,
           TRY_CAST(regexp_extract(l_commitdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS commitdate,
           TRY_CAST(regexp_extract(l_receiptdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS receiptdate
    FROM dss_lineitem
    WHERE commitdate IS NOT NULL AND receiptdate IS NOT NULL
)
SELECT d.suppkey, d.receiptdate,
       count(*) FILTER (i.receiptdate = d.receiptdate) AS day_items, count(*) AS window_items,
       count(*) FILTER (i.receiptdate > i.commitdate) AS window_late,
       window_late / window_items AS late_rate
FROM (SELECT DISTINCT suppkey, receiptdate FROM deliveries) d
JOIN deliveries i
  ON i.suppkey = d.suppkey AND i.receiptdate BETWEEN d.receiptdate - 89 AND d.receiptdate
GROUP BY d.suppkey, d.receiptdate
