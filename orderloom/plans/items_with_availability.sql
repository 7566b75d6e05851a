WITH geography AS (
    SELECT nationkey, nation_name, r_name
    FROM dss_nation JOIN dss_region ON regionkey = r_regionkey
),
good_suppliers AS (
    SELECT suppkey, supplier_name, supplier_address,
           nation_name AS supplier_nation, r_name AS supplier_region
    FROM dss_supplier JOIN geography USING (nationkey)
),
good_products AS (
    SELECT partkey, product_name, product_manufacture, product_brand, product_type,
           product_size, product_container, retailprice
    FROM dss_part
    WHERE coalesce(product_size, '') SIMILAR TO '(-?\d{1,12})?'
      AND coalesce(retailprice, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
),
good_offers AS (
    SELECT partkey, suppkey, availqty, supplycost
    FROM dss_partsupp
    WHERE coalesce(availqty, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
      AND coalesce(supplycost, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
),
good_items AS (
    SELECT orderkey, partkey, suppkey,
           TRY_CAST(l_linenumber AS BIGINT) AS linenumber,
           TRY_CAST(l_quantity AS DOUBLE) AS quantity,
           TRY_CAST(l_extendedprice AS DOUBLE) AS extendedprice,
           TRY_CAST(l_discount AS DOUBLE) AS discount,
           TRY_CAST(l_tax AS DOUBLE) AS tax,
           l_returnflag AS returnflag, l_linestatus AS linestatus,
           TRY_CAST(regexp_extract(l_shipdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS shipdate,
           TRY_CAST(regexp_extract(l_commitdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS commitdate,
           TRY_CAST(regexp_extract(l_receiptdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS receiptdate,
           commitdate - receiptdate AS delay,
           l_shipinstruct AS shipinstruct, l_shipmode AS shipmode
    FROM dss_lineitem
    WHERE shipdate IS NOT NULL AND delay IS NOT NULL
      AND coalesce(l_linenumber, '') SIMILAR TO '(-?\d{1,12})?'
      AND coalesce(l_quantity, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
      AND coalesce(l_extendedprice, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
      AND coalesce(l_discount, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
      AND coalesce(l_tax, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
),
one_supplier AS (
    SELECT DISTINCT ON (suppkey) * FROM good_suppliers ORDER BY ALL NULLS FIRST
),
one_product AS (
    SELECT DISTINCT ON (partkey) * FROM good_products ORDER BY ALL NULLS FIRST
),
one_offer AS (
    SELECT DISTINCT ON (partkey, suppkey) * FROM good_offers ORDER BY ALL NULLS FIRST
)
SELECT i.* EXCLUDE (partkey, suppkey),
       product_name, product_manufacture, product_brand, product_type,
       TRY_CAST(product_size AS BIGINT) AS product_size, product_container,
       TRY_CAST(retailprice AS DOUBLE) AS retailprice,
       s.* EXCLUDE (suppkey),
       TRY_CAST(availqty AS DOUBLE) AS availqty, TRY_CAST(supplycost AS DOUBLE) AS supplycost
FROM good_items i
LEFT JOIN one_product p ON p.partkey = i.partkey
LEFT JOIN one_supplier s ON s.suppkey = i.suppkey
LEFT JOIN one_offer f ON f.partkey = i.partkey AND f.suppkey = i.suppkey
