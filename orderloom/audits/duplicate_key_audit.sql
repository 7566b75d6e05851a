WITH keyed(table_name, key_value, row_count, variants) AS (
    SELECT 'dss_customer', CAST(t.custkey AS VARCHAR), count(*), count(DISTINCT t)
    FROM dss_customer t GROUP BY 2
    UNION ALL
    SELECT 'dss_supplier', CAST(t.suppkey AS VARCHAR), count(*), count(DISTINCT t)
    FROM dss_supplier t GROUP BY 2
    UNION ALL
    SELECT 'dss_part', CAST(t.partkey AS VARCHAR), count(*), count(DISTINCT t)
    FROM dss_part t GROUP BY 2
    UNION ALL
    SELECT 'dss_partsupp', t.partkey || '|' || t.suppkey, count(*), count(DISTINCT t)
    FROM dss_partsupp t GROUP BY 2
    UNION ALL
    SELECT 'dss_order', CAST(t.orderkey AS VARCHAR), count(*), count(DISTINCT t)
    FROM dss_order t GROUP BY 2
)
SELECT * FROM keyed WHERE row_count > 1 AND key_value IS NOT NULL
