-- Every well interest line has working, override, royalty and net revenue interests.
SELECT asset_interest_id AS record_id,
       CASE WHEN missing <> '' THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN missing <> '' THEN 'missing: ' || missing ELSE 'PASS' END AS message
FROM (
    SELECT asset_interest_id,
           concat_ws('; ',
               CASE WHEN wi IS NULL THEN 'wi' END,
               CASE WHEN orri IS NULL THEN 'orri' END,
               CASE WHEN ri IS NULL THEN 'ri' END,
               CASE WHEN nrioil IS NULL THEN 'nrioil' END,
               CASE WHEN nrigas IS NULL THEN 'nrigas' END) AS missing
    FROM asset_interest
)
