-- Every payee has a payment method.
SELECT agreement_payee_id AS record_id,
       CASE WHEN payment_method_code IS NULL THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN payment_method_code IS NULL THEN 'payment_method_code is missing' ELSE 'PASS' END AS message
FROM payee
