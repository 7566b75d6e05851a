WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY partkey) AS reach
    FROM (SELECT DISTINCT orderkey, partkey FROM dss_lineitem WHERE partkey IS NOT NULL)
)
SELECT a.partkey AS partkey_a, b.partkey AS partkey_b, count(*) AS orders_both,
       a.reach AS orders_a, b.reach AS orders_b,
       count(*) * (SELECT count(DISTINCT orderkey) FROM baskets) / (a.reach * b.reach) AS lift
FROM baskets a JOIN baskets b ON a.orderkey = b.orderkey AND a.partkey < b.partkey
GROUP BY a.partkey, b.partkey, a.reach, b.reach
HAVING count(*) >= 3
