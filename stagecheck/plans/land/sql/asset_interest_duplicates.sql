-- Interest lines equal in well and all twelve values (NULL equals NULL) form one group.
SELECT min(asset_interest_id) AS record_id,
       count(*) AS rows,
       CASE WHEN count(*) > 1 THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN count(*) > 1 THEN 'loaded ' || CAST(count(*) AS VARCHAR) || ' times' ELSE 'PASS' END AS message
FROM asset_interest
GROUP BY asset_id, wi, orri, ri, nrioil, nrigas, apo_wi, apo_nrioil, apo_nrigas, apo_ori, apo_ri, bcpwi, acpwi
