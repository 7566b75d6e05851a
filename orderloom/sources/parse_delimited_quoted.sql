WITH widths(file_name, column_count) AS (
    VALUES ('dss_region.csv', 3), ('dss_nation.csv', 4), ('dss_customer.csv', 8),
           ('dss_supplier.csv', 7), ('dss_part.csv', 9), ('dss_partsupp.csv', 5),
           ('dss_order.csv', 9), ('dss_lineitem.csv', 16)
),
cut AS (
    SELECT *,
           regexp_full_match(line || ';', '(("([^"]|"")*"|[^";][^;]*|);)*') AS well_quoted,
           list_transform(
               regexp_extract_all(line || ';', '("([^"]|"")*"|[^";][^;]*|);', 1),
               lambda piece: IF(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece)) AS texts
    FROM export_lines
    WHERE line_no != 1 AND line != ''
)
SELECT file_name, shard, line_no,
       CASE WHEN well_quoted
            THEN list_transform(range(column_count), lambda i: nullif(texts[i + 1], '')) END AS fields
FROM cut JOIN widths USING (file_name)
