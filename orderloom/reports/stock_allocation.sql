WITH open_items AS (
    SELECT partkey, suppkey, orderkey,
           TRY_CAST(regexp_extract(l_commitdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS commitdate,
           TRY_CAST(regexp_extract(l_quantity, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(19, 2)) AS quantity
    FROM dss_lineitem
    WHERE l_linestatus = 'O' AND partkey IS NOT NULL AND suppkey IS NOT NULL
      AND commitdate IS NOT NULL AND quantity > 0
),
stocks AS (
    SELECT partkey, suppkey,
           min(TRY_CAST(regexp_extract(availqty, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(19, 2))) AS lowest
    FROM dss_partsupp
    GROUP BY ALL
),
queue AS (
    SELECT *, greatest(coalesce(lowest, 0), 0) AS stock,
           sum(wanted) OVER (PARTITION BY partkey, suppkey ORDER BY commitdate, orderkey) AS claimed
    FROM (SELECT * EXCLUDE (quantity), sum(quantity) AS wanted FROM open_items GROUP BY ALL)
    LEFT JOIN stocks USING (partkey, suppkey)
)
SELECT partkey, suppkey, commitdate, orderkey, CAST(wanted AS DOUBLE) AS demand,
       CAST(served AS DOUBLE) AS allocated, CAST(wanted - served AS DOUBLE) AS shortfall
FROM (SELECT *, least(claimed, stock) - least(claimed - wanted, stock) AS served FROM queue)
