-- Net acreages within the acreage they are part of, NULL as 0; only the first violation is named.
SELECT agreement_tract_id AS record_id,
       CASE WHEN coalesce(net_mineral_acres_calc, 0) > coalesce(gross_acres, 0)
              OR coalesce(first_party_net_acres_calc, 0) > coalesce(gross_acres, 0)
              OR coalesce(company_net_acres_calc, 0) > coalesce(net_mineral_acres_calc, 0) THEN 'FAIL'
            ELSE 'PASS' END AS status,
       CASE WHEN coalesce(net_mineral_acres_calc, 0) > coalesce(gross_acres, 0) THEN 'net_mineral_acres_calc exceeds gross_acres'
            WHEN coalesce(first_party_net_acres_calc, 0) > coalesce(gross_acres, 0) THEN 'first_party_net_acres_calc exceeds gross_acres'
            WHEN coalesce(company_net_acres_calc, 0) > coalesce(net_mineral_acres_calc, 0) THEN 'company_net_acres_calc exceeds net_mineral_acres_calc'
            ELSE 'PASS' END AS message
FROM agreement_tract
