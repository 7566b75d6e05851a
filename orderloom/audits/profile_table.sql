WITH cells AS (
    -- An empty table gives one placeholder row, so that its columns are still listed.
    SELECT 'dss_region' AS table_name, *
    FROM (SELECT 1 AS is_row, CAST(COLUMNS(*) AS VARCHAR) FROM dss_region) POSITIONAL JOIN range(1)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row, range))))
    UNION ALL
    SELECT 'dss_nation' AS table_name, *
    FROM (SELECT 1 AS is_row, CAST(COLUMNS(*) AS VARCHAR) FROM dss_nation) POSITIONAL JOIN range(1)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row, range))))
    UNION ALL
    SELECT 'dss_customer' AS table_name, *
    FROM (SELECT 1 AS is_row, CAST(COLUMNS(*) AS VARCHAR) FROM dss_customer) POSITIONAL JOIN range(1)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row, range))))
    UNION ALL
    SELECT 'dss_supplier' AS table_name, *
    FROM (SELECT 1 AS is_row, CAST(COLUMNS(*) AS VARCHAR) FROM dss_supplier) POSITIONAL JOIN range(1)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row, range))))
    UNION ALL
    SELECT 'dss_part' AS table_name, *
    FROM (SELECT 1 AS is_row, CAST(COLUMNS(*) AS VARCHAR) FROM dss_part) POSITIONAL JOIN range(1)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row, range))))
    UNION ALL
    SELECT 'dss_partsupp' AS table_name, *
    FROM (SELECT 1 AS is_row, CAST(COLUMNS(*) AS VARCHAR) FROM dss_partsupp) POSITIONAL JOIN range(1)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row, range))))
    UNION ALL
    SELECT 'dss_order' AS table_name, *
    FROM (SELECT 1 AS is_row, CAST(COLUMNS(*) AS VARCHAR) FROM dss_order) POSITIONAL JOIN range(1)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row, range))))
    UNION ALL
    SELECT 'dss_lineitem' AS table_name, *
    FROM (SELECT 1 AS is_row, CAST(COLUMNS(*) AS VARCHAR) FROM dss_lineitem) POSITIONAL JOIN range(1)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row, range))))
)
SELECT table_name, column_name, count(is_row) AS row_count,
       count(is_row) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       IF(column_name LIKE '%key', CAST(min(TRY_CAST(value AS BIGINT)) AS VARCHAR), min(value))
           AS min_value,
       IF(column_name LIKE '%key', CAST(max(TRY_CAST(value AS BIGINT)) AS VARCHAR), max(value))
           AS max_value
FROM cells
GROUP BY table_name, column_name
