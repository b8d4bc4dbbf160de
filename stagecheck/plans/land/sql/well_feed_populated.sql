-- One row: CHECK while the accounting well extract is empty.
SELECT CAST(NULL AS BIGINT) AS record_id,
       CASE WHEN EXISTS (SELECT 1 FROM acctg_well) THEN 'PASS' ELSE 'CHECK' END AS status,
       CASE WHEN EXISTS (SELECT 1 FROM acctg_well) THEN 'PASS' ELSE 'the accounting well extract is empty' END AS message
