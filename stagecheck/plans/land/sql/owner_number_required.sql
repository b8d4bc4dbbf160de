-- Every owner in the owner master has an owner number.
SELECT owner_id AS record_id,
       CASE WHEN owner_number IS NULL THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN owner_number IS NULL THEN 'owner_number is missing' ELSE 'PASS' END AS message
FROM owner_master
