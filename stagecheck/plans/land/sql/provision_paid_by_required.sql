-- Every provision says who pays it.
SELECT agreement_provision_id AS record_id,
       CASE WHEN agreement_paid_by_code IS NULL THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN agreement_paid_by_code IS NULL THEN 'agreement_paid_by_code is missing' ELSE 'PASS' END AS message
FROM provision
