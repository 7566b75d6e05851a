WITH good_offers AS (
    SELECT partkey, suppkey, availqty, supplycost
    FROM dss_partsupp
    WHERE coalesce(availqty, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
      AND coalesce(supplycost, '') SIMILAR TO '(-?\d{1,12}(\.\d\d?)?)?'
)
SELECT partkey || '|' || suppkey AS ckey, availqty, supplycost FROM good_offers
