-- API numbers are exactly fourteen ASCII digits after trailing spaces; NULL passes.
SELECT asset_id AS record_id,
       CASE WHEN NOT regexp_full_match(rtrim(api_number), '[0-9]{14}') THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN NOT regexp_full_match(rtrim(api_number), '[0-9]{14}') THEN 'api_number is not 14 digits'
            ELSE 'PASS' END AS message
FROM asset
