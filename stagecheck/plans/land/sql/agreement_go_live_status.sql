owned AS (
    SELECT agreement_id, l.*
    FROM agreement a JOIN log l ON l.area = 'Agreement' AND l.record_id = a.agreement_id
    UNION ALL
    SELECT t.agreement_id, l.*
    FROM agreement_tract t JOIN log l ON l.area = 'AgreementTract' AND l.record_id = t.agreement_tract_id
    UNION ALL
    SELECT t.agreement_id, l.*
    FROM agreement_tract t JOIN tract_doi d USING (agreement_tract_id)
    JOIN log l ON l.area = 'AgreementTractDOI' AND l.record_id = d.agreement_tract_doi_id
    UNION ALL
    SELECT p.agreement_id, l.*
    FROM provision p JOIN log l ON l.area = 'AgreementProvision' AND l.record_id = p.agreement_provision_id
    UNION ALL
    SELECT p.agreement_id, l.*
    FROM provision p JOIN payee y USING (agreement_provision_id)
    JOIN log l ON l.area = 'AgreementPayee' AND l.record_id = y.agreement_payee_id
)
SELECT a.agreement_id,
       count(*) FILTER (WHERE o.status = 'FAIL') AS failed_count,
       count(*) FILTER (WHERE o.status = 'CHECK') AS check_count,
       count(DISTINCT o.check_id) FILTER (WHERE o.status = 'FAIL') AS failed_checks,
       CASE WHEN failed_count > 0 THEN 'FAIL' WHEN check_count > 0 THEN 'CHECK' ELSE 'PASS' END AS status
FROM agreement a LEFT JOIN owned o ON o.agreement_id = a.agreement_id
GROUP BY a.agreement_id
