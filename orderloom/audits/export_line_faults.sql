WITH cut AS (
    SELECT *, string_split(line, ';') AS f FROM export_lines WHERE line_no != 1 AND line != ''
),
layouts(file_name, needed, dates, ints, numbers, nation_at) AS (
    VALUES ('dss_region.csv', 2, [], [], [], NULL),
           ('dss_nation.csv', 3, [], [], [], NULL),
           ('dss_customer.csv', 7, [], [], [], 4),
           ('dss_supplier.csv', 4, [], [], [], 4),
           ('dss_part.csv', 8, [], [6], [8], NULL),
           ('dss_partsupp.csv', 4, [], [], [3, 4], NULL),
           ('dss_order.csv', 8, [5], [8], [4], NULL),
           ('dss_lineitem.csv', 15, [11, 12, 13], [4], [5, 6, 7, 8], NULL)
),
regions AS (
    SELECT f[1] AS regionkey FROM cut WHERE file_name = 'dss_region.csv' AND len(f) >= 2
),
nations AS (
    SELECT DISTINCT ON (nationkey) f[1] AS nationkey, f[2] AS nation_name, f[3] AS regionkey
    FROM cut
    WHERE file_name = 'dss_nation.csv' AND len(f) >= 3
    ORDER BY ALL
),
judged AS (
    SELECT file_name, shard, line_no,
        CASE
            WHEN len(f) < needed THEN 'short_line'
            WHEN file_name = 'dss_order.csv' AND f[1] NOT SIMILAR TO '-?\d{1,12}' THEN 'bad_key'
            WHEN list_bool_or(list_transform(dates, lambda i:
                TRY_CAST(regexp_extract(f[i], '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) IS NULL))
                THEN 'bad_date'
            WHEN list_bool_or(list_transform(ints, lambda i: f[i] NOT SIMILAR TO '(-?\d{1,12})?'))
                OR list_bool_or(list_transform(numbers, lambda i:
                    f[i] NOT SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'))
                THEN 'bad_number'
            WHEN nation_at IS NULL THEN NULL
            WHEN n.nationkey IS NULL THEN 'unknown_nation'
            WHEN n.regionkey NOT IN (FROM regions) THEN 'unknown_region'
        END AS reason
    FROM cut
    JOIN layouts USING (file_name)
    LEFT JOIN nations n ON n.nationkey = f[nation_at]
)
SELECT * FROM judged WHERE reason IS NOT NULL
