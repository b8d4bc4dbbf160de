-- Company interests name one of the client's company codes.
SELECT agreement_tract_doi_id AS record_id,
       CASE WHEN coalesce(upper(rtrim(owner_name)) IN ('BRASSHORN', 'BRASSHORN OP', 'KESTREL MIDSTREAM'), false) THEN 'PASS'
            ELSE 'FAIL' END AS status,
       CASE WHEN coalesce(upper(rtrim(owner_name)) IN ('BRASSHORN', 'BRASSHORN OP', 'KESTREL MIDSTREAM'), false) THEN 'PASS'
            ELSE 'unknown company name: ' || coalesce(owner_name, '(null)') END AS message
FROM tract_doi
WHERE company_int = 1
