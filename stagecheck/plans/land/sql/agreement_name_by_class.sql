-- Agreement name set exactly on contract (CON) agreements; a missing class fails.
SELECT agreement_id AS record_id,
       CASE WHEN upper(rtrim(agreement_class_code)) IS NULL THEN 'FAIL'
            WHEN upper(rtrim(agreement_class_code)) = 'CON' AND agreement_name IS NULL THEN 'FAIL'
            WHEN upper(rtrim(agreement_class_code)) <> 'CON' AND agreement_name IS NOT NULL THEN 'FAIL'
            ELSE 'PASS' END AS status,
       CASE WHEN upper(rtrim(agreement_class_code)) IS NULL THEN 'agreement class code is missing'
            WHEN upper(rtrim(agreement_class_code)) = 'CON' AND agreement_name IS NULL THEN 'contract agreement has no name'
            WHEN upper(rtrim(agreement_class_code)) <> 'CON' AND agreement_name IS NOT NULL THEN 'agreement name is set on a non-contract class'
            ELSE 'PASS' END AS message
FROM agreement
