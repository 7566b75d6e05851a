WITH journeys AS (
    SELECT l_shipmode AS shipmode,
           TRY_CAST(regexp_extract(l_shipdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS shipped,
           TRY_CAST(regexp_extract(l_commitdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS promised,
           TRY_CAST(regexp_extract(l_receiptdate, '^"(\d{4}-\d\d?-\d\d?)"$', 1) AS DATE) AS received
    FROM dss_lineitem
)
SELECT transit_day, shipmode, count(*) AS in_transit,
       count(*) FILTER (promised < transit_day) AS overdue
FROM (SELECT *, shipped + CAST(unnest(range(received - shipped)) AS INT) AS transit_day FROM journeys)
GROUP BY ALL
