SELECT orderkey, l_linenumber, partkey || '|' || suppkey AS ckey FROM dss_lineitem
