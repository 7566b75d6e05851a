WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY orderkey, l_linenumber) AS source_rows FROM dss_lineitem
)
SELECT DISTINCT ON (orderkey, l_linenumber) * FROM counted ORDER BY ALL NULLS FIRST
