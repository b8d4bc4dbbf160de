-- The tract's legal location exists in the land grid; NULL text is 'NULL' and NULL township or range is 0.
WITH grid AS (
    SELECT DISTINCT upper(rtrim(coalesce(state_abbr, 'NULL'))) AS k1, upper(rtrim(coalesce(county, 'NULL'))) AS k2,
           coalesce(twp, 0) AS k3, upper(rtrim(coalesce(twpdir, 'NULL'))) AS k4, coalesce(rng, 0) AS k5,
           upper(rtrim(coalesce(sec, 'NULL'))) AS k6, upper(rtrim(coalesce(survey, 'NULL'))) AS k7,
           upper(rtrim(coalesce(abstract, 'NULL'))) AS k8, upper(rtrim(coalesce(block, 'NULL'))) AS k9,
           upper(rtrim(coalesce(parcel_id, 'NULL'))) AS k10
    FROM land_grid
),
tracts AS (
    SELECT agreement_tract_id, upper(rtrim(coalesce(state_abbr, 'NULL'))) AS k1, upper(rtrim(coalesce(county, 'NULL'))) AS k2,
           coalesce(twp, 0) AS k3, upper(rtrim(coalesce(twpdir, 'NULL'))) AS k4, coalesce(rng, 0) AS k5,
           upper(rtrim(coalesce(sec, 'NULL'))) AS k6, upper(rtrim(coalesce(survey, 'NULL'))) AS k7,
           upper(rtrim(coalesce(abstract, 'NULL'))) AS k8, upper(rtrim(coalesce(block, 'NULL'))) AS k9,
           upper(rtrim(coalesce(parcel_id, 'NULL'))) AS k10
    FROM agreement_tract
)
SELECT agreement_tract_id AS record_id,
       CASE WHEN found THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN found THEN 'PASS' ELSE 'legal location is not in the land grid' END AS message
FROM (
    SELECT t.agreement_tract_id,
           EXISTS (SELECT 1 FROM grid g
                   WHERE g.k1 = t.k1 AND g.k2 = t.k2 AND g.k3 = t.k3 AND g.k4 = t.k4 AND g.k5 = t.k5
                     AND g.k6 = t.k6 AND g.k7 = t.k7 AND g.k8 = t.k8 AND g.k9 = t.k9 AND g.k10 = t.k10) AS found
    FROM tracts t
)
