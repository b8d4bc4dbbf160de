-- Owners against the accounting owner extract on normalized number; no rows while the extract is empty.
WITH feed AS (
    SELECT upper(rtrim(owner_number)) AS k, min(upper(rtrim(owner_name))) AS lo, max(upper(rtrim(owner_name))) AS hi
    FROM acctg_owner
    GROUP BY 1
),
owners AS (
    SELECT owner_id, upper(rtrim(owner_number)) AS k, upper(rtrim(owner_name)) AS n
    FROM owner_master
),
verdicts AS (
    SELECT o.owner_id AS record_id, CAST(NULL AS VARCHAR) AS record_key,
           CASE WHEN f.k IS NULL THEN 'FAIL'
                WHEN o.n IS NOT NULL AND f.lo IS NOT NULL AND (f.lo <> o.n OR f.hi <> o.n) THEN 'FAIL'
                ELSE 'PASS' END AS status,
           CASE WHEN f.k IS NULL THEN 'owner is missing from the accounting extract'
                WHEN o.n IS NOT NULL AND f.lo IS NOT NULL AND (f.lo <> o.n OR f.hi <> o.n)
                     THEN 'owner name ' || o.n || ' differs from feed ' || CASE WHEN f.lo <> o.n THEN f.lo ELSE f.hi END
                ELSE 'PASS' END AS message
    FROM owners o LEFT JOIN feed f ON o.k = f.k
    UNION ALL
    SELECT CAST(NULL AS BIGINT), f.k, 'FAIL',
           CASE WHEN f.k IS NULL THEN 'accounting owner rows without an owner number'
                ELSE 'accounting owner ' || f.k || ' is not in the owner master' END
    FROM feed f
    WHERE f.k IS NULL OR NOT EXISTS (SELECT 1 FROM owners o WHERE o.k = f.k)
)
SELECT * FROM verdicts WHERE EXISTS (SELECT 1 FROM acctg_owner)
