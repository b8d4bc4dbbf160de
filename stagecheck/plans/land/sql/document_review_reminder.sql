-- One standing CHECK row, whatever the agreement table holds.
SELECT CAST(NULL AS BIGINT) AS record_id, 'CHECK' AS status,
       'open the source documents and compare them with the loaded agreements' AS message
FROM (SELECT count(*) AS n FROM (SELECT 1 FROM agreement LIMIT 1))
