WITH geography AS (
    SELECT * FROM nation LEFT JOIN region ON n_regionkey = r_regionkey
),
full_items AS (
    SELECT l_orderkey AS orderkey, CAST(l_linenumber AS BIGINT) AS linenumber, l_quantity AS quantity,
           l_extendedprice AS extendedprice, l_discount AS discount, l_tax AS tax,
           l_returnflag AS returnflag, l_linestatus AS linestatus,
           CAST(l_shipdate AS DATE) AS shipdate, p_name AS product_name, p_brand AS product_brand,
           p_type AS product_type, CAST(p_size AS BIGINT) AS product_size,
           p_retailprice AS retailprice, s_name AS supplier_name, n_name AS supplier_nation,
           r_name AS supplier_region
    FROM lineitem
    LEFT JOIN part ON p_partkey = l_partkey
    LEFT JOIN (supplier JOIN geography ON s_nationkey = n_nationkey) ON s_suppkey = l_suppkey
),
placed_items AS (
    SELECT CAST(row_number() OVER in_order - 1 AS INT) AS item_position, *
    FROM full_items
    WINDOW in_order AS (PARTITION BY orderkey ORDER BY
        linenumber NULLS FIRST, quantity NULLS FIRST, extendedprice NULLS FIRST,
        discount NULLS FIRST, tax NULLS FIRST, returnflag NULLS FIRST, linestatus NULLS FIRST,
        shipdate NULLS FIRST, product_name NULLS FIRST, product_brand NULLS FIRST,
        product_type NULLS FIRST, product_size NULLS FIRST, retailprice NULLS FIRST,
        supplier_name NULLS FIRST, supplier_nation NULLS FIRST, supplier_region NULLS FIRST)
)
SELECT CAST(o_orderkey AS DOUBLE) AS orderkey, o_orderstatus AS orderstatus,
       o_totalprice AS totalprice, CAST(o_orderdate AS DATE) AS orderdate,
       o_orderpriority AS orderpriority, c_name AS customer_name, c_mktsegment AS mktsegment,
       n_name AS customer_nation, r_name AS customer_region, i.* EXCLUDE (orderkey)
FROM orders
LEFT JOIN (customer JOIN geography ON c_nationkey = n_nationkey) ON c_custkey = o_custkey
LEFT JOIN placed_items i ON i.orderkey = o_orderkey
