WITH geography AS (
    SELECT nationkey, nation_name, r_name
    FROM dss_nation JOIN dss_region ON regionkey = r_regionkey
)
SELECT custkey, customer_name, customer_addres, mktsegment,
       nation_name AS customer_nation, r_name AS customer_region
FROM dss_customer JOIN geography USING (nationkey)
