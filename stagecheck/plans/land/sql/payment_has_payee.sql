-- Payment provisions have at least one payee.
SELECT agreement_provision_id AS record_id,
       CASE WHEN has_payee THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN has_payee THEN 'PASS' ELSE 'payment provision has no payee' END AS message
FROM (
    SELECT p.agreement_provision_id,
           EXISTS (SELECT 1 FROM payee y WHERE y.agreement_provision_id = p.agreement_provision_id) AS has_payee
    FROM provision p
    WHERE upper(rtrim(p.agreement_provision_type_code)) IN ('BN', 'COMPROY', 'DBN', 'DRILL', 'EXT', 'MIN', 'MR', 'P1', 'RA', 'RN', 'ROWPAY', 'ROY', 'SI', 'SPF', 'SUR', 'SURPAY', 'SURPAYWELL', 'MSPT')
)
