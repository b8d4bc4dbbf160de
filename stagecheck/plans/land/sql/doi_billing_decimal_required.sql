-- Every division-of-interest row has a billing decimal.
SELECT agreement_tract_doi_id AS record_id,
       CASE WHEN billing_decimal IS NULL THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN billing_decimal IS NULL THEN 'billing_decimal is missing' ELSE 'PASS' END AS message
FROM tract_doi
