WITH cut AS (
    SELECT *, string_split(line, ';') AS f FROM export_lines WHERE line_no != 1 AND line != ''
)
SELECT shard, line_no,
       f[1] AS orderkey, f[2] AS partkey, f[3] AS suppkey, f[4] AS l_linenumber,
       f[5] AS l_quantity, f[6] AS l_extendedprice, f[7] AS l_discount, f[8] AS l_tax,
       f[9] AS l_returnflag, f[10] AS l_linestatus, f[11] AS l_shipdate,
       f[12] AS l_commitdate, f[13] AS l_receiptdate, f[14] AS l_shipinstruct,
       f[15] AS l_shipmode, f[16] AS l_comment
FROM cut
WHERE file_name = 'dss_lineitem.csv'
