-- Provision amount equals the exact sum of its payees' amounts; NULL on either side passes.
WITH sums AS (
    SELECT agreement_provision_id, CAST(sum(payee_amount) AS DECIMAL(28, 2)) AS payee_total
    FROM payee
    GROUP BY agreement_provision_id
)
SELECT p.agreement_provision_id AS record_id,
       s.payee_total,
       CASE WHEN p.provision_amount <> s.payee_total THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN p.provision_amount <> s.payee_total
            THEN 'provision amount ' || CAST(p.provision_amount AS VARCHAR) || ' differs from payee total '
                 || CAST(s.payee_total AS VARCHAR)
            ELSE 'PASS' END AS message
FROM provision p JOIN sums s ON p.agreement_provision_id = s.agreement_provision_id
