WITH one_customer AS (
    SELECT DISTINCT ON (custkey) * FROM dss_customer ORDER BY ALL NULLS FIRST
)
SELECT o.* EXCLUDE (custkey, comment), IF(c.custkey IS NULL, o.comment, c.comment) AS comment,
       c.* EXCLUDE (custkey, comment)
FROM dss_order o LEFT JOIN one_customer c ON c.custkey = o.custkey
