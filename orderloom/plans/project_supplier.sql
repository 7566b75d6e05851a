WITH geography AS (
    SELECT nationkey, nation_name, r_name
    FROM dss_nation JOIN dss_region ON regionkey = r_regionkey
),
good_suppliers AS (
    SELECT suppkey, supplier_name, supplier_address,
           nation_name AS supplier_nation, r_name AS supplier_region
    FROM dss_supplier JOIN geography USING (nationkey)
)
SELECT DISTINCT ON (suppkey) * FROM good_suppliers ORDER BY ALL NULLS FIRST
