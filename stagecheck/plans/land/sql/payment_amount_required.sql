-- Payment provisions have an amount.
SELECT agreement_provision_id AS record_id,
       CASE WHEN provision_amount IS NULL THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN provision_amount IS NULL THEN 'provision_amount is missing' ELSE 'PASS' END AS message
FROM provision
WHERE upper(rtrim(agreement_provision_type_code)) IN ('BN', 'COMPROY', 'DBN', 'DRILL', 'EXT', 'MIN', 'MR', 'P1', 'RA', 'RN', 'ROWPAY', 'ROY', 'SI', 'SPF', 'SUR', 'SURPAY', 'SURPAYWELL', 'MSPT')
