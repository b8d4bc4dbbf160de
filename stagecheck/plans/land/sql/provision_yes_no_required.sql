-- Every provision has its yes/no flag; its value is not tested.
SELECT agreement_provision_id AS record_id,
       CASE WHEN yes_no IS NULL THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN yes_no IS NULL THEN 'yes_no is missing' ELSE 'PASS' END AS message
FROM provision
