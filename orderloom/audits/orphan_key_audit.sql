WITH audits(child_table, parent_table, child_rows, null_rows, orphan_rows, orphan_keys) AS (
    SELECT 'dss_nation', 'dss_region', count(*), count(*) - count(link),
           count(link) FILTER (known IS NULL), count(DISTINCT link) FILTER (known IS NULL)
    FROM (SELECT regionkey AS link FROM dss_nation)
    LEFT JOIN (SELECT DISTINCT r_regionkey AS known FROM dss_region) ON link = known
    UNION ALL
    SELECT 'dss_customer', 'dss_nation', count(*), count(*) - count(link),
           count(link) FILTER (known IS NULL), count(DISTINCT link) FILTER (known IS NULL)
    FROM (SELECT nationkey AS link FROM dss_customer)
    LEFT JOIN (SELECT DISTINCT nationkey AS known FROM dss_nation) ON link = known
    UNION ALL
    SELECT 'dss_supplier', 'dss_nation', count(*), count(*) - count(link),
           count(link) FILTER (known IS NULL), count(DISTINCT link) FILTER (known IS NULL)
    FROM (SELECT nationkey AS link FROM dss_supplier)
    LEFT JOIN (SELECT DISTINCT nationkey AS known FROM dss_nation) ON link = known
    UNION ALL
    SELECT 'dss_order', 'dss_customer', count(*), count(*) - count(link),
           count(link) FILTER (known IS NULL), count(DISTINCT link) FILTER (known IS NULL)
    FROM (SELECT custkey AS link FROM dss_order)
    LEFT JOIN (SELECT DISTINCT custkey AS known FROM dss_customer) ON link = known
    UNION ALL
    SELECT 'dss_partsupp', 'dss_part', count(*), count(*) - count(link),
           count(link) FILTER (known IS NULL), count(DISTINCT link) FILTER (known IS NULL)
    FROM (SELECT partkey AS link FROM dss_partsupp)
    LEFT JOIN (SELECT DISTINCT partkey AS known FROM dss_part) ON link = known
    UNION ALL
    SELECT 'dss_partsupp', 'dss_supplier', count(*), count(*) - count(link),
           count(link) FILTER (known IS NULL), count(DISTINCT link) FILTER (known IS NULL)
    FROM (SELECT suppkey AS link FROM dss_partsupp)
    LEFT JOIN (SELECT DISTINCT suppkey AS known FROM dss_supplier) ON link = known
    UNION ALL
    SELECT 'dss_lineitem', 'dss_order', count(*), count(*) - count(link),
           count(link) FILTER (known IS NULL), count(DISTINCT link) FILTER (known IS NULL)
    FROM (SELECT orderkey AS link FROM dss_lineitem)
    LEFT JOIN (SELECT DISTINCT orderkey AS known FROM dss_order) ON link = known
    UNION ALL
    SELECT 'dss_lineitem', 'dss_part', count(*), count(*) - count(link),
           count(link) FILTER (known IS NULL), count(DISTINCT link) FILTER (known IS NULL)
    FROM (SELECT partkey AS link FROM dss_lineitem)
    LEFT JOIN (SELECT DISTINCT partkey AS known FROM dss_part) ON link = known
    UNION ALL
    SELECT 'dss_lineitem', 'dss_supplier', count(*), count(*) - count(link),
           count(link) FILTER (known IS NULL), count(DISTINCT link) FILTER (known IS NULL)
    FROM (SELECT suppkey AS link FROM dss_lineitem)
    LEFT JOIN (SELECT DISTINCT suppkey AS known FROM dss_supplier) ON link = known
    UNION ALL
    SELECT 'dss_lineitem', 'dss_partsupp', count(*), count(*) - count(link),
           count(link) FILTER (known IS NULL), count(DISTINCT link) FILTER (known IS NULL)
    FROM (SELECT partkey || '|' || suppkey AS link FROM dss_lineitem)
    LEFT JOIN (SELECT DISTINCT partkey || '|' || suppkey AS known FROM dss_partsupp) ON link = known
)
SELECT * FROM audits
