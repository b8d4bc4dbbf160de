-- Owner number required except on placeholder rows; an unknown (NULL) name does not fail.
SELECT agreement_tract_doi_id AS record_id,
       CASE WHEN owner_number IS NULL AND NOT (upper(rtrim(owner_name)) IN ('ROYALTY RATE', 'OVERRIDE BURDEN')) THEN 'FAIL'
            ELSE 'PASS' END AS status,
       CASE WHEN owner_number IS NULL AND NOT (upper(rtrim(owner_name)) IN ('ROYALTY RATE', 'OVERRIDE BURDEN'))
            THEN 'owner_number is missing' ELSE 'PASS' END AS message
FROM tract_doi
