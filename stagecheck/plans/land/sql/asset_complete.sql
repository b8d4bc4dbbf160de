-- Every well has its name, class, type, status and area.
SELECT asset_id AS record_id,
       CASE WHEN missing <> '' THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN missing <> '' THEN 'missing: ' || missing ELSE 'PASS' END AS message
FROM (
    SELECT asset_id,
           concat_ws('; ',
               CASE WHEN asset_name IS NULL THEN 'asset_name' END,
               CASE WHEN asset_class_code IS NULL THEN 'asset_class_code' END,
               CASE WHEN asset_type_code IS NULL THEN 'asset_type_code' END,
               CASE WHEN asset_status_code IS NULL THEN 'asset_status_code' END,
               CASE WHEN area_id IS NULL THEN 'area_id' END) AS missing
    FROM asset
)
