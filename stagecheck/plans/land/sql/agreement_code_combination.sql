-- Agreement class, type and rights codes with each tract's status code against the allowed tuples.
WITH allowed AS (
    SELECT * FROM (VALUES ('LSE')) c(cls), (VALUES ('OGL'), ('MEM')) t(typ), (VALUES ('MIN'), ('ALL')) r(rights),
                  (VALUES ('ACT'), ('HBP'), ('EXP'), ('REL'), ('ORR'), ('NPR'), ('MIN'), ('PMN')) s(st)
    UNION ALL
    SELECT * FROM (VALUES ('CON')) c(cls), (VALUES ('SURF'), ('PIPE'), ('PART')) t(typ), (VALUES ('SURF'), ('WI')) r(rights),
                  (VALUES ('ACT'), ('EXP'), ('REL')) s(st)
    UNION ALL
    SELECT * FROM (VALUES ('ROW')) c(cls), (VALUES ('SURF'), ('PIPE')) t(typ), (VALUES ('SURF')) r(rights),
                  (VALUES ('ACT'), ('EXP')) s(st)
    UNION ALL
    SELECT * FROM (VALUES ('JOA')) c(cls), (VALUES ('PART')) t(typ), (VALUES ('WI')) r(rights), (VALUES ('ACT'), ('HBP')) s(st)
    UNION ALL
    SELECT * FROM (VALUES ('SWD')) c(cls), (VALUES ('SURF')) t(typ), (VALUES ('SURF')) r(rights), (VALUES ('ACT')) s(st)
),
pairs AS (
    SELECT a.agreement_id, t.agreement_tract_id,
           upper(rtrim(a.agreement_class_code)) AS p1, upper(rtrim(a.agreement_type_code)) AS p2,
           upper(rtrim(a.agreement_rights_type_code)) AS p3, upper(rtrim(t.agreement_tract_status_code)) AS p4
    FROM agreement_tract t JOIN agreement a ON t.agreement_id = a.agreement_id
)
SELECT agreement_id AS record_id,
       CAST(agreement_tract_id AS VARCHAR) AS record_key,
       CASE WHEN ok THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN ok THEN 'PASS'
            ELSE 'code combination not allowed: ' || concat_ws('/', coalesce(p1, '(null)'), coalesce(p2, '(null)'),
                                                              coalesce(p3, '(null)'), coalesce(p4, '(null)')) END AS message
FROM (
    SELECT *, EXISTS (SELECT 1 FROM allowed WHERE cls = p1 AND typ = p2 AND rights = p3 AND st = p4) AS ok
    FROM pairs
)
