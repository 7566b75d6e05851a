WITH products AS (
    SELECT partkey,
           sum(TRY_CAST(regexp_extract(l_extendedprice, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(19, 2))
               * (1 - TRY_CAST(regexp_extract(l_discount, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(19, 2)))
           ) AS earned
    FROM dss_lineitem
    WHERE partkey IS NOT NULL
    GROUP BY partkey
    HAVING earned > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(earned) OVER best_first AS reached,
           sum(earned) OVER () AS total
    FROM products
    WINDOW best_first AS (ORDER BY earned DESC, partkey)
)
SELECT partkey, CAST(earned AS DOUBLE) AS revenue, position, reached / total AS cumulative_share,
       CASE WHEN reached - earned < total * 0.80 THEN 'A'
            WHEN reached - earned < total * 0.95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
