-- Every division-of-interest row has a conveyed decimal.
SELECT agreement_tract_doi_id AS record_id,
       CASE WHEN conveyed_decimal IS NULL THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN conveyed_decimal IS NULL THEN 'conveyed_decimal is missing' ELSE 'PASS' END AS message
FROM tract_doi
