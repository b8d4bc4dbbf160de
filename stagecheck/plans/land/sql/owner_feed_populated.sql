-- One row: CHECK while the accounting owner extract is empty.
SELECT CAST(NULL AS BIGINT) AS record_id,
       CASE WHEN EXISTS (SELECT 1 FROM acctg_owner) THEN 'PASS' ELSE 'CHECK' END AS status,
       CASE WHEN EXISTS (SELECT 1 FROM acctg_owner) THEN 'PASS' ELSE 'the accounting owner extract is empty' END AS message
