-- Each link has a link back: parent and child ends swapped, type codes normalized, NULL tract as 0.
WITH ends AS (
    SELECT cross_reference_id,
           upper(rtrim(parent_type_code)) AS pt, parent_id AS pid, coalesce(parent_tract_id, 0) AS ptr,
           upper(rtrim(child_type_code)) AS ct, child_id AS cid, coalesce(child_tract_id, 0) AS ctr
    FROM cross_reference
)
SELECT cross_reference_id AS record_id,
       CASE WHEN back THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN back THEN 'PASS'
            ELSE 'no reverse link for ' || concat_ws(' ', coalesce(pt, '(null)'), CAST(pid AS VARCHAR), 'tract', CAST(ptr AS VARCHAR))
                 || ' -> ' || concat_ws(' ', coalesce(ct, '(null)'), CAST(cid AS VARCHAR), 'tract', CAST(ctr AS VARCHAR)) END AS message
FROM (
    SELECT e.*,
           EXISTS (SELECT 1 FROM ends r
                   WHERE r.pt = e.ct AND r.pid = e.cid AND r.ptr = e.ctr
                     AND r.ct = e.pt AND r.cid = e.pid AND r.ctr = e.ptr) AS back
    FROM ends e
)
