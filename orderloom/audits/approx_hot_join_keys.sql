WITH join_keys(table_name, column_name, key_value) AS (
    SELECT 'dss_lineitem', 'orderkey', orderkey FROM dss_lineitem
    UNION ALL SELECT 'dss_lineitem', 'partkey', partkey FROM dss_lineitem
    UNION ALL SELECT 'dss_lineitem', 'suppkey', suppkey FROM dss_lineitem
    UNION ALL SELECT 'dss_order', 'custkey', custkey FROM dss_order
),
counts AS (
    SELECT table_name, column_name, key_value,
           CAST(sum(count(*)) OVER (PARTITION BY table_name, column_name) AS BIGINT) AS filled_rows,
           count(*) AS row_estimate
    FROM join_keys
    WHERE key_value IS NOT NULL
    GROUP BY table_name, column_name, key_value
)
SELECT * FROM counts WHERE row_estimate * 100 >= filled_rows
