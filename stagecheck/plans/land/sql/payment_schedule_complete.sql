-- Payment provisions have first and last call dates, frequency and frequency unit.
SELECT agreement_provision_id AS record_id,
       CASE WHEN missing <> '' THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN missing <> '' THEN 'missing: ' || missing ELSE 'PASS' END AS message
FROM (
    SELECT agreement_provision_id,
           concat_ws('; ',
               CASE WHEN first_call_date IS NULL THEN 'first_call_date' END,
               CASE WHEN last_call_date IS NULL THEN 'last_call_date' END,
               CASE WHEN frequency IS NULL THEN 'frequency' END,
               CASE WHEN frequency_unit IS NULL THEN 'frequency_unit' END) AS missing
    FROM provision
    WHERE upper(rtrim(agreement_provision_type_code)) IN ('BN', 'COMPROY', 'DBN', 'DRILL', 'EXT', 'MIN', 'MR', 'P1', 'RA', 'RN', 'ROWPAY', 'ROY', 'SI', 'SPF', 'SUR', 'SURPAY', 'SURPAYWELL', 'MSPT')
)
