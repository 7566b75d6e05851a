SELECT partkey,
       list(struct_pack(suppkey, availqty, supplycost, ps_comment) ORDER BY
           suppkey NULLS FIRST, availqty NULLS FIRST, supplycost NULLS FIRST,
           ps_comment NULLS FIRST) AS offers
FROM dss_partsupp
GROUP BY partkey
