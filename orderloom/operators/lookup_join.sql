WITH names AS (
    SELECT DISTINCT ON (suppkey) suppkey, supplier_name FROM dss_supplier ORDER BY ALL NULLS FIRST
)
SELECT orderkey, partkey, i.suppkey, l_linenumber, supplier_name, n.suppkey IS NOT NULL AS found
FROM dss_lineitem i LEFT JOIN names n ON n.suppkey = i.suppkey
