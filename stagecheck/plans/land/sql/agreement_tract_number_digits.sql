-- Tract numbers are exactly four ASCII digits after trailing spaces; NULL passes.
SELECT agreement_tract_id AS record_id,
       CASE WHEN NOT regexp_full_match(rtrim(agreement_tract_number), '[0-9]{4}') THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN NOT regexp_full_match(rtrim(agreement_tract_number), '[0-9]{4}') THEN 'agreement_tract_number is not 4 digits'
            ELSE 'PASS' END AS message
FROM agreement_tract
