-- Each tract has a LESSOR interest and a company interest (company_int = 1) among its DOI rows.
WITH roles AS (
    SELECT agreement_tract_id,
           bool_or(upper(rtrim(agreement_tract_doi_interest_type_code)) = 'LESSOR') AS lessor,
           bool_or(company_int = 1) AS company
    FROM tract_doi
    GROUP BY agreement_tract_id
)
SELECT t.agreement_tract_id AS record_id,
       CASE WHEN NOT coalesce(r.lessor, false) OR NOT coalesce(r.company, false) THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN NOT coalesce(r.lessor, false) THEN 'no lessor interest'
            WHEN NOT coalesce(r.company, false) THEN 'no company interest'
            ELSE 'PASS' END AS message
FROM agreement_tract t LEFT JOIN roles r ON t.agreement_tract_id = r.agreement_tract_id
