WITH geography AS (
    SELECT nationkey, nation_name, r_name
    FROM dss_nation JOIN dss_region ON regionkey = r_regionkey
),
good_customers AS (
    SELECT custkey, customer_name, customer_addres, mktsegment,
           nation_name AS customer_nation, r_name AS customer_region
    FROM dss_customer JOIN geography USING (nationkey)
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
good_orders AS (
    SELECT orderkey, custkey, orderstatus, TRY_CAST(o.totalprice AS DOUBLE) AS totalprice,
           TRY_CAST(regexp_extract(o.orderdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS orderdate,
           orderpriority, TRY_CAST(o.shippriority AS BIGINT) AS shippriority
    FROM dss_order o
    WHERE TRY_CAST(regexp_extract(o.orderdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) IS NOT NULL
      AND coalesce(o.totalprice, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
      AND coalesce(o.shippriority, '') SIMILAR TO '(-?\d{1,12})?'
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
loaded_items AS (
    SELECT * FROM good_items SEMI JOIN good_orders USING (orderkey)
),
stored_items AS (
    SELECT extendedprice FROM good_items JOIN good_orders USING (orderkey)
),
keys AS (
    SELECT 'dss_customer' AS table_name, count(*) AS held,
           EXISTS (FROM good_orders n WHERE n.custkey = g.custkey) AS named
    FROM good_customers g GROUP BY custkey
    UNION ALL
    SELECT 'dss_supplier' AS table_name, count(*) AS held,
           EXISTS (FROM loaded_items n WHERE n.suppkey = g.suppkey) AS named
    FROM good_suppliers g GROUP BY suppkey
    UNION ALL
    SELECT 'dss_part' AS table_name, count(*) AS held,
           EXISTS (FROM loaded_items n WHERE n.partkey = g.partkey) AS named
    FROM good_products g GROUP BY partkey
    UNION ALL
    SELECT 'dss_partsupp' AS table_name, count(*) AS held,
           EXISTS (FROM loaded_items n WHERE n.partkey = g.partkey AND n.suppkey = g.suppkey) AS named
    FROM good_offers g GROUP BY partkey, suppkey
),
sizes (table_name, source_rows) AS (
    SELECT 'dss_customer', count(*) FROM dss_customer
    UNION ALL SELECT 'dss_supplier', count(*) FROM dss_supplier
    UNION ALL SELECT 'dss_part', count(*) FROM dss_part
    UNION ALL SELECT 'dss_partsupp', count(*) FROM dss_partsupp
    UNION ALL SELECT 'dss_order', count(*) FROM dss_order
    UNION ALL SELECT 'dss_lineitem', count(*) FROM dss_lineitem
),
figures (table_name, accepted, loaded, shadowed, loaded_amount, stored_rows, stored_amount) AS (
    SELECT table_name, sum(held), count(*) FILTER (named), sum(held - 1) FILTER (named),
           NULL, NULL, NULL
    FROM keys GROUP BY table_name
    UNION ALL
    SELECT 'dss_order', count(*), count(*), 0, coalesce(sum(totalprice::DECIMAL(14, 2)), 0),
           count(*), coalesce(sum(totalprice::DECIMAL(14, 2)), 0)
    FROM good_orders
    UNION ALL
    SELECT 'dss_lineitem', (SELECT count(*) FROM good_items), count(*), 0,
           coalesce(sum(extendedprice::DECIMAL(14, 2)), 0), (SELECT count(*) FROM stored_items),
           (SELECT coalesce(sum(extendedprice::DECIMAL(14, 2)), 0) FROM stored_items)
    FROM loaded_items
)
SELECT table_name, source_rows, (source_rows - coalesce(accepted, 0))::BIGINT AS rejected_rows,
       coalesce(loaded, 0) AS loaded_rows, coalesce(shadowed, 0)::BIGINT AS shadowed_rows,
       source_rows - rejected_rows - loaded_rows - shadowed_rows AS unused_rows,
       loaded_amount::DOUBLE AS loaded_amount, stored_rows, stored_amount::DOUBLE AS stored_amount
FROM sizes LEFT JOIN figures USING (table_name)
