-- Company interests on ORRI, NPRI, MIN and PARTMIN tracts must not use the plain interest types.
WITH tracts AS (
    SELECT agreement_tract_id, agreement_id, agreement_tract_number,
           CASE upper(rtrim(agreement_tract_status_code))
                WHEN 'ACT' THEN 'ACTIVE' WHEN 'HBP' THEN 'HBP' WHEN 'EXP' THEN 'EXPIRED' WHEN 'REL' THEN 'RELEASED'
                WHEN 'TBD' THEN 'PENDING' WHEN 'ORR' THEN 'ORRI' WHEN 'NPR' THEN 'NPRI' WHEN 'MIN' THEN 'MIN'
                WHEN 'PMN' THEN 'PARTMIN' END AS category
    FROM agreement_tract
    WHERE agreement_id IN (SELECT agreement_id FROM agreement)
),
subjects AS (
    SELECT d.agreement_tract_doi_id, t.agreement_id, t.agreement_tract_number, t.category,
           upper(rtrim(d.agreement_tract_doi_interest_type_code)) AS kind
    FROM tract_doi d JOIN tracts t ON d.agreement_tract_id = t.agreement_tract_id
    WHERE d.company_int = 1 AND t.category IS NOT NULL
)
SELECT agreement_tract_doi_id AS record_id,
       CASE WHEN expected IS NULL THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN expected IS NULL THEN 'PASS'
            ELSE 'agreement ' || CAST(agreement_id AS VARCHAR) || ' tract ' || coalesce(agreement_tract_number, '')
                 || ': company interest type should be ' || expected END AS message
FROM (
    SELECT *,
           CASE WHEN category = 'ORRI' AND kind = 'ORRI' THEN 'COORRI'
                WHEN category = 'NPRI' AND kind = 'NPRI' THEN 'CONPRI'
                WHEN category = 'MIN' AND kind = 'MIN' THEN 'COMIN'
                WHEN category = 'PARTMIN' AND kind = 'MIN' THEN 'COMIN' END AS expected
    FROM subjects
)
