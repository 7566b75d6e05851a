SELECT orderkey, partkey, suppkey, partkey || '|' || suppkey AS ckey,
       TRY_CAST(regexp_extract(l_linenumber, '^-?\d{1,12}$') AS BIGINT) AS linenumber,
       TRY_CAST(regexp_extract(l_quantity, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS quantity,
       TRY_CAST(regexp_extract(l_extendedprice, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS extendedprice,
       TRY_CAST(regexp_extract(l_discount, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS discount,
       TRY_CAST(regexp_extract(l_tax, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS tax,
       l_returnflag AS returnflag, l_linestatus AS linestatus,
       TRY_CAST(regexp_extract(l_shipdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS shipdate,
       TRY_CAST(regexp_extract(l_commitdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS commitdate,
       TRY_CAST(regexp_extract(l_receiptdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS receiptdate,
       commitdate - receiptdate AS delay,
       l_shipinstruct AS shipinstruct, l_shipmode AS shipmode,
       list_filter([
           IF(linenumber IS NULL AND l_linenumber != '', 'linenumber', NULL),
           IF(quantity IS NULL AND l_quantity != '', 'quantity', NULL),
           IF(extendedprice IS NULL AND l_extendedprice != '', 'extendedprice', NULL),
           IF(discount IS NULL AND l_discount != '', 'discount', NULL),
           IF(tax IS NULL AND l_tax != '', 'tax', NULL),
           IF(shipdate IS NULL, 'shipdate', NULL),
           IF(commitdate IS NULL, 'commitdate', NULL),
           IF(receiptdate IS NULL, 'receiptdate', NULL)
       ], lambda name: name IS NOT NULL) AS faults
FROM dss_lineitem
