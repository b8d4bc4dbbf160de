-- All eight acreage figures of a tract are set; the message lists the missing ones in order.
SELECT agreement_tract_id AS record_id,
       CASE WHEN missing <> '' THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN missing <> '' THEN 'missing: ' || missing ELSE 'PASS' END AS message
FROM (
    SELECT agreement_tract_id,
           concat_ws('; ',
               CASE WHEN gross_acres IS NULL THEN 'gross_acres' END,
               CASE WHEN gross_reported_acres IS NULL THEN 'gross_reported_acres' END,
               CASE WHEN first_party_net_acres_calc IS NULL THEN 'first_party_net_acres_calc' END,
               CASE WHEN group_net_acres_calc IS NULL THEN 'group_net_acres_calc' END,
               CASE WHEN company_net_acres_calc IS NULL THEN 'company_net_acres_calc' END,
               CASE WHEN company_nria_calc IS NULL THEN 'company_nria_calc' END,
               CASE WHEN responsible_net_acres_calc IS NULL THEN 'responsible_net_acres_calc' END,
               CASE WHEN net_mineral_acres_calc IS NULL THEN 'net_mineral_acres_calc' END) AS missing
    FROM agreement_tract
)
