SELECT custkey, regionkey, r_name AS region
FROM dss_customer
LEFT JOIN dss_nation USING (nationkey)
LEFT JOIN dss_region ON regionkey = r_regionkey
