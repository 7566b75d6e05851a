WITH costs AS (
    SELECT partkey, suppkey,
           min(TRY_CAST(regexp_extract(supplycost, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(19, 2))) AS cost
    FROM dss_partsupp
    WHERE suppkey IS NOT NULL
    GROUP BY ALL
    HAVING cost IS NOT NULL
),
best AS (
    SELECT DISTINCT ON (partkey) * FROM costs ORDER BY cost, suppkey
),
bought AS (
    SELECT partkey, cost,
           TRY_CAST(regexp_extract(l_quantity, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(19, 2)) AS quantity
    FROM dss_lineitem JOIN costs USING (partkey, suppkey)
)
SELECT partkey, best.suppkey AS best_suppkey, CAST(best.cost AS DOUBLE) AS best_cost,
       count(quantity) AS item_rows,
       CAST(coalesce(sum(quantity * (bought.cost - best.cost)), 0) AS DOUBLE) AS savings
FROM best LEFT JOIN bought USING (partkey)
GROUP BY partkey, best.suppkey, best.cost
