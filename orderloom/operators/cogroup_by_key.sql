WITH order_lists AS (
    SELECT orderkey,
           list(struct_pack(custkey, orderstatus, totalprice, orderdate) ORDER BY
               custkey NULLS FIRST, orderstatus NULLS FIRST, totalprice NULLS FIRST,
               orderdate NULLS FIRST) AS orders
    FROM dss_order
    GROUP BY orderkey
),
item_lists AS (
    SELECT orderkey,
           list(struct_pack(partkey, suppkey, l_linenumber, l_quantity, l_extendedprice) ORDER BY
               partkey NULLS FIRST, suppkey NULLS FIRST, l_linenumber NULLS FIRST,
               l_quantity NULLS FIRST, l_extendedprice NULLS FIRST) AS items
    FROM dss_lineitem
    GROUP BY orderkey
)
SELECT orderkey, coalesce(o.orders, []) AS orders, coalesce(i.items, []) AS items
FROM order_lists o FULL JOIN item_lists i USING (orderkey)
