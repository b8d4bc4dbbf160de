WITH judged AS (
    SELECT t.agreement_tract_id AS record_id,
           CASE WHEN a.area_id IS NULL THEN 'area'
                WHEN NOT EXISTS (SELECT 1 FROM setup_entry e WHERE e.entry_type = 'TEAM' AND e.area_id = t.area_id) THEN 'team'
                WHEN p.setup_entry_id IS NULL THEN 'prospect'
                WHEN NOT EXISTS (SELECT 1 FROM setup_entry e WHERE e.entry_type = 'BASIN' AND e.setup_entry_id = p.area_geo_basin_id) THEN 'basin'
                WHEN NOT EXISTS (SELECT 1 FROM setup_entry e WHERE e.entry_type = 'FORMATION' AND e.area_geo_basin_id = p.area_geo_basin_id) THEN 'formation'
           END AS missing
    FROM agreement_tract t
    LEFT JOIN area a ON a.area_id = t.area_id
    LEFT JOIN setup_entry p ON p.entry_type = 'PROSPECT' AND p.setup_entry_id = a.area_hierarchy_id
)
SELECT record_id, missing, CASE WHEN missing IS NULL THEN 'PASS' ELSE 'FAIL' END AS status
FROM judged
