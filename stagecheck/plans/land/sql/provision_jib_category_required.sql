-- Every provision has a joint-interest billing category.
SELECT agreement_provision_id AS record_id,
       CASE WHEN agreement_jib_category_code IS NULL THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN agreement_jib_category_code IS NULL THEN 'agreement_jib_category_code is missing' ELSE 'PASS' END AS message
FROM provision
