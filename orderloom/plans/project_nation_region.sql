SELECT nationkey, nation_name AS nation, r_name AS region
FROM dss_nation JOIN dss_region ON regionkey = r_regionkey
