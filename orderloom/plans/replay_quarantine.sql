WITH usable_orders AS (
    SELECT orderkey, TRY_CAST(replace(totalprice, ',', '.') AS DOUBLE) AS total,
           TRY_CAST(trim(regexp_extract(orderdate, '^("\d{4}-\d\d?-\d\d?"|\d{4}-\d\d?-\d\d?)$'), '"') AS DATE) AS day,
           orderdate NOT LIKE '"%' OR coalesce(totalprice, '') LIKE '%,%' AS recovered
    FROM dss_order
    WHERE day IS NOT NULL
      AND coalesce(totalprice, '') SIMILAR TO '(-?\d{1,12}([.,]\d\d?)?)?'
      AND coalesce(shippriority, '') SIMILAR TO '(-?\d{1,12})?'
),
usable_items AS (
    SELECT orderkey, count(*) AS item_count,
           count(*) FILTER (
               l_shipdate[1] || l_commitdate[1] || l_receiptdate[1] != '"""'
               OR concat(l_quantity, l_extendedprice, l_discount, l_tax) LIKE '%,%'
           ) AS recovered_items,
           sum(TRY_CAST(replace(l_quantity, ',', '.') AS DOUBLE)) AS quantity
    FROM dss_lineitem
    WHERE coalesce(l_linenumber, '') SIMILAR TO '(-?\d{1,12})?'
      AND coalesce(l_quantity, '') SIMILAR TO '(-?\d{1,12}([.,]\d\d?)?)?'
      AND coalesce(l_extendedprice, '') SIMILAR TO '(-?\d{1,12}([.,]\d\d?)?)?'
      AND coalesce(l_discount, '') SIMILAR TO '(-?\d{1,12}([.,]\d\d?)?)?'
      AND coalesce(l_tax, '') SIMILAR TO '(-?\d{1,12}([.,]\d\d?)?)?'
      AND TRY_CAST(trim(regexp_extract(l_shipdate, '^("\d{4}-\d\d?-\d\d?"|\d{4}-\d\d?-\d\d?)$'), '"') AS DATE) IS NOT NULL
      AND TRY_CAST(trim(regexp_extract(l_commitdate, '^("\d{4}-\d\d?-\d\d?"|\d{4}-\d\d?-\d\d?)$'), '"') AS DATE) IS NOT NULL
      AND TRY_CAST(trim(regexp_extract(l_receiptdate, '^("\d{4}-\d\d?-\d\d?"|\d{4}-\d\d?-\d\d?)$'), '"') AS DATE) IS NOT NULL
    GROUP BY orderkey
)
SELECT orderkey::DOUBLE AS orderkey,
       CASE WHEN recovered THEN 'inserted' WHEN recovered_items > 0 THEN 'updated' ELSE 'kept' END
           AS action,
       day AS orderdate, total AS totalprice, coalesce(item_count, 0) AS item_count,
       coalesce(recovered_items, 0) AS recovered_items, quantity
FROM usable_orders LEFT JOIN usable_items USING (orderkey)
