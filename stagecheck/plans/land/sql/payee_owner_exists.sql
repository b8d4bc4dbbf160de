-- A payee's owner number, trailing blanks removed and case ignored, is in the owner master.
SELECT agreement_payee_id AS record_id,
       CASE WHEN found THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN found THEN 'PASS'
            ELSE 'owner number ' || coalesce(owner_number, '(null)') || ' is not in the owner master' END AS message
FROM (
    SELECT p.agreement_payee_id, p.owner_number,
           EXISTS (SELECT 1 FROM owner_master o
                   WHERE upper(rtrim(o.owner_number)) = upper(rtrim(p.owner_number))) AS found
    FROM payee p
)
