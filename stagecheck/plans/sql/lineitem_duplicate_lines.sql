-- One row per (order, line number): FAIL when that pair was loaded more than once.
SELECT l_orderkey AS record_id, l_linenumber AS line, count(*) AS rows,
       CASE WHEN count(*) > 1 THEN 'FAIL' ELSE 'PASS' END AS status
FROM lineitem
GROUP BY l_orderkey, l_linenumber
