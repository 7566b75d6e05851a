WITH kept_orders AS (
    SELECT * FROM dss_order WHERE md5(CAST(orderkey AS VARCHAR)) < '1a'
),
kept_items AS (
    SELECT * FROM dss_lineitem SEMI JOIN kept_orders USING (orderkey)
),
kept_customers AS (
    SELECT * FROM dss_customer SEMI JOIN kept_orders USING (custkey)
),
kept_suppliers AS (
    SELECT * FROM dss_supplier SEMI JOIN kept_items USING (suppkey)
),
kept_nations AS (
    SELECT * FROM dss_nation
    WHERE nationkey IN (SELECT nationkey FROM kept_customers UNION SELECT nationkey FROM kept_suppliers)
),
kept AS (
    SELECT 'dss_order' AS table_name, orderkey AS key_value FROM kept_orders
    UNION ALL SELECT 'dss_lineitem', orderkey FROM kept_items
    UNION ALL SELECT 'dss_customer', custkey FROM kept_customers
    UNION ALL SELECT 'dss_supplier', suppkey FROM kept_suppliers
    UNION ALL SELECT 'dss_nation', nationkey FROM kept_nations
    UNION ALL SELECT 'dss_part', partkey FROM dss_part SEMI JOIN kept_items USING (partkey)
    UNION ALL
    SELECT 'dss_partsupp', partkey FROM dss_partsupp SEMI JOIN kept_items USING (partkey, suppkey)
    UNION ALL
    SELECT 'dss_region', r_regionkey FROM dss_region SEMI JOIN kept_nations ON regionkey = r_regionkey
)
SELECT *, count(*) AS row_count FROM kept GROUP BY ALL
