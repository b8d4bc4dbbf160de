-- Formation range and list of a tract are calculated.
SELECT agreement_tract_id AS record_id,
       CASE WHEN missing <> '' THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN missing <> '' THEN 'missing: ' || missing ELSE 'PASS' END AS message
FROM (
    SELECT agreement_tract_id,
           concat_ws('; ',
               CASE WHEN formation_from_calc IS NULL THEN 'formation_from_calc' END,
               CASE WHEN formation_to_calc IS NULL THEN 'formation_to_calc' END,
               CASE WHEN formations_calc IS NULL THEN 'formations_calc' END) AS missing
    FROM agreement_tract
)
