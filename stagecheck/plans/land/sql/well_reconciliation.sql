-- Wells against the accounting well extract on normalized well number, interests NULL as 0.
WITH feed AS (
    SELECT upper(rtrim(well_number)) AS k,
           min(coalesce(wi, 0)) AS lo1, max(coalesce(wi, 0)) AS hi1,
           min(coalesce(orri, 0)) AS lo2, max(coalesce(orri, 0)) AS hi2,
           min(coalesce(ri, 0)) AS lo3, max(coalesce(ri, 0)) AS hi3,
           min(coalesce(nrioil, 0)) AS lo4, max(coalesce(nrioil, 0)) AS hi4,
           min(coalesce(nrigas, 0)) AS lo5, max(coalesce(nrigas, 0)) AS hi5,
           min(coalesce(apo_wi, 0)) AS lo6, max(coalesce(apo_wi, 0)) AS hi6,
           min(coalesce(apo_nri, 0)) AS lo7, max(coalesce(apo_nri, 0)) AS hi7
    FROM acctg_well
    GROUP BY 1
),
wells AS (
    SELECT asset_id, upper(rtrim(asset_number)) AS k,
           coalesce(wi_calc, 0) AS v1, coalesce(orri_calc, 0) AS v2, coalesce(ri_calc, 0) AS v3,
           coalesce(nrioil_calc, 0) AS v4, coalesce(nrigas_calc, 0) AS v5, coalesce(apo_wi_calc, 0) AS v6,
           coalesce(apo_nri_calc, 0) AS v7
    FROM asset
),
paired AS (
    SELECT w.asset_id, f.k AS feed_key,
           concat_ws('; ',
               CASE WHEN f.lo1 <> w.v1 OR f.hi1 <> w.v1 THEN 'wi_calc/wi' END,
               CASE WHEN f.lo2 <> w.v2 OR f.hi2 <> w.v2 THEN 'orri_calc/orri' END,
               CASE WHEN f.lo3 <> w.v3 OR f.hi3 <> w.v3 THEN 'ri_calc/ri' END,
               CASE WHEN f.lo4 <> w.v4 OR f.hi4 <> w.v4 THEN 'nrioil_calc/nrioil' END,
               CASE WHEN f.lo5 <> w.v5 OR f.hi5 <> w.v5 THEN 'nrigas_calc/nrigas' END,
               CASE WHEN f.lo6 <> w.v6 OR f.hi6 <> w.v6 THEN 'apo_wi_calc/apo_wi' END,
               CASE WHEN f.lo7 <> w.v7 OR f.hi7 <> w.v7 THEN 'apo_nri_calc/apo_nri' END) AS unequal
    FROM wells w LEFT JOIN feed f ON w.k = f.k
)
SELECT asset_id AS record_id, CAST(NULL AS VARCHAR) AS record_key,
       CASE WHEN feed_key IS NULL OR unequal <> '' THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN feed_key IS NULL THEN 'well is missing from the accounting extract'
            WHEN unequal <> '' THEN 'unequal: ' || unequal
            ELSE 'PASS' END AS message
FROM paired
UNION ALL
SELECT CAST(NULL AS BIGINT) AS record_id, f.k AS record_key, 'FAIL' AS status,
       CASE WHEN f.k IS NULL THEN 'accounting well rows without a well number'
            ELSE 'accounting well ' || f.k || ' has no asset' END AS message
FROM feed f
WHERE f.k IS NULL OR NOT EXISTS (SELECT 1 FROM wells w WHERE w.k = f.k)
