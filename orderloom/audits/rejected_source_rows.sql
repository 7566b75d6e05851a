WITH geography AS (
    SELECT nationkey, nation_name, r_name
    FROM dss_nation JOIN dss_region ON regionkey = r_regionkey
),
verdicts(source, reason, record) AS (
    SELECT 'dss_part', CASE
        WHEN NOT (coalesce(product_size, '') SIMILAR TO '(-?\d{1,12})?'
            AND coalesce(retailprice, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?')
        THEN 'bad_number'
    END, to_json(t)
    FROM dss_part t
    UNION ALL
    SELECT 'dss_partsupp', CASE
        WHEN NOT (coalesce(availqty, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
            AND coalesce(supplycost, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?')
        THEN 'bad_number'
    END, to_json(t)
    FROM dss_partsupp t
    UNION ALL
    SELECT 'dss_order', CASE
        WHEN TRY_CAST(regexp_extract(orderdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) IS NULL
        THEN 'bad_date'
        WHEN NOT (coalesce(totalprice, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
            AND coalesce(shippriority, '') SIMILAR TO '(-?\d{1,12})?')
        THEN 'bad_number'
    END, to_json(t)
    FROM dss_order t
    UNION ALL
    SELECT 'dss_lineitem', CASE
        WHEN TRY_CAST(regexp_extract(l_shipdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) IS NULL
          OR TRY_CAST(regexp_extract(l_commitdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) IS NULL
          OR TRY_CAST(regexp_extract(l_receiptdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) IS NULL
        THEN 'bad_date'
        WHEN NOT (coalesce(l_linenumber, '') SIMILAR TO '(-?\d{1,12})?'
            AND coalesce(l_quantity, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
            AND coalesce(l_extendedprice, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
            AND coalesce(l_discount, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
            AND coalesce(l_tax, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?')
        THEN 'bad_number'
    END, to_json(t)
    FROM dss_lineitem t
    UNION ALL
    SELECT 'dss_customer', CASE
        WHEN nationkey IN (SELECT nationkey FROM geography) THEN NULL
        WHEN nationkey IN (SELECT nationkey FROM dss_nation) THEN 'unknown_region'
        ELSE 'unknown_nation'
    END, to_json(t)
    FROM dss_customer t
    UNION ALL
    SELECT 'dss_supplier', CASE
        WHEN nationkey IN (SELECT nationkey FROM geography) THEN NULL
        WHEN nationkey IN (SELECT nationkey FROM dss_nation) THEN 'unknown_region'
        ELSE 'unknown_nation'
    END, to_json(t)
    FROM dss_supplier t
)
SELECT source, reason, CAST(record AS VARCHAR) AS record FROM verdicts WHERE reason IS NOT NULL
