WITH one_offer AS (
    SELECT DISTINCT ON (partkey, suppkey) * FROM dss_partsupp ORDER BY ALL NULLS FIRST
)
SELECT orderkey, partkey, suppkey, l_linenumber, availqty, supplycost, ps_comment
FROM dss_lineitem LEFT JOIN one_offer USING (partkey, suppkey)
