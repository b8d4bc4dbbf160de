-- Every agreement tract has an operating area.
SELECT agreement_tract_id AS record_id,
       CASE WHEN area_id IS NULL THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN area_id IS NULL THEN 'area_id is missing' ELSE 'PASS' END AS message
FROM agreement_tract
