-- Working, override, royalty and net revenue interests of a well total at most 100, NULL as 0.
SELECT asset_id AS record_id,
       CASE WHEN total > 100 THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN total > 100 THEN 'total ' || CAST(total AS VARCHAR) || ' exceeds 100' ELSE 'PASS' END AS message
FROM (
    SELECT asset_id,
           coalesce(wi_calc, 0) + coalesce(orri_calc, 0) + coalesce(ri_calc, 0) + coalesce(nrioil_calc, 0)
           + coalesce(nrigas_calc, 0) AS total
    FROM asset
)
