WITH RECURSIVE links AS (
    SELECT DISTINCT a.suppkey, b.suppkey AS other
    FROM dss_partsupp a JOIN dss_partsupp b USING (partkey)
    WHERE a.suppkey IS NOT NULL AND b.suppkey IS NOT NULL
),
reach AS (
    SELECT suppkey, suppkey AS origin FROM links
    UNION
    SELECT other, origin FROM reach JOIN links USING (suppkey) WHERE other > origin
),
members AS (
    SELECT suppkey, min(origin) AS network_id FROM reach GROUP BY suppkey
),
sizes AS (
    SELECT network_id, count(DISTINCT suppkey) AS network_suppliers,
           count(DISTINCT partkey) AS network_products
    FROM members JOIN dss_partsupp USING (suppkey)
    GROUP BY network_id
)
SELECT * FROM members JOIN sizes USING (network_id)
