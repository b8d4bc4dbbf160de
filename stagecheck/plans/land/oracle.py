"""Reference SQL of the land-records checks, for testing the Spark plans.

Each check's expected verdicts are stated independently in its own ``.sql``
file (DuckDB dialect, tables as views under their names) in ``sql/`` beside
this module. The SQL of the log, the report, the open items and the area
summary is composed from those files here, as module constants.
"""

from __future__ import annotations

from pathlib import Path

from stagecheck.plans.land.pack import LAND_PACK

SQL_DIR = Path(__file__).with_name("sql")


def check_sql(check_id: str) -> str:
    """The reference SQL of one check."""
    return (SQL_DIR / f"{check_id}.sql").read_text()


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _log_sql() -> str:
    arms = []
    for check in LAND_PACK:
        key = "CAST(record_key AS VARCHAR)" if check.has_key else "CAST(NULL AS VARCHAR)"
        arms.append(
            f"SELECT {_quote(check.check_id)} AS check_id, {_quote(check.area)} AS area, "
            f"CAST(record_id AS BIGINT) AS record_id, {key} AS record_key, status, message\n"
            f"FROM (\n{check_sql(check.check_id).strip()}\n)"
        )
    return "\nUNION ALL\n".join(arms)


def _check_list_sql() -> str:
    rows = ",\n    ".join(
        f"({_quote(c.check_id)}, {_quote(c.area)}, {_quote(c.checklist)})" for c in LAND_PACK
    )
    return f"SELECT * FROM (VALUES\n    {rows}\n) AS checks(check_id, area, checklist)"


LAND_QC_LOG_SQL = _log_sql()

QC_OPEN_ITEMS_SQL = f"SELECT * FROM (\n{LAND_QC_LOG_SQL}\n) WHERE status IN ('FAIL', 'CHECK')"

QC_AREA_SUMMARY_SQL = f"""
SELECT area, status, count(*) AS rows_logged, count(DISTINCT record_id) AS records,
       count(DISTINCT check_id) AS checks
FROM (
{LAND_QC_LOG_SQL}
)
GROUP BY area, status
"""

LAND_QC_REPORT_SQL = f"""
WITH log AS (
{LAND_QC_LOG_SQL}
),
issues AS (SELECT * FROM log WHERE status <> 'PASS'),
checks AS ({_check_list_sql()}),
counts AS (
    SELECT check_id, count(*) FILTER (WHERE status = 'FAIL') AS failed_count,
           count(*) FILTER (WHERE status = 'CHECK') AS check_count
    FROM issues GROUP BY check_id
),
ids AS (
    SELECT check_id, 0 AS grp, rn, CAST(record_id AS VARCHAR) AS txt
    FROM (SELECT check_id, record_id, row_number() OVER (PARTITION BY check_id ORDER BY record_id) AS rn
          FROM (SELECT DISTINCT check_id, record_id FROM issues WHERE status = 'FAIL' AND record_id IS NOT NULL))
    WHERE rn <= 5
),
keys AS (
    SELECT check_id, 1 AS grp, rn, record_key AS txt
    FROM (SELECT check_id, record_key, row_number() OVER (PARTITION BY check_id ORDER BY record_key) AS rn
          FROM (SELECT DISTINCT check_id, record_key FROM issues
                WHERE status = 'FAIL' AND record_id IS NULL AND record_key IS NOT NULL))
    WHERE rn <= 5
),
examples AS (
    SELECT check_id, string_agg(txt, '; ' ORDER BY pos) AS example_ids
    FROM (SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY grp, rn) AS pos
          FROM (SELECT * FROM ids UNION ALL SELECT * FROM keys))
    WHERE pos <= 5
    GROUP BY check_id
),
digest AS (
    SELECT check_id, string_agg(message, chr(10) ORDER BY rn) AS comments
    FROM (SELECT check_id, message,
                 row_number() OVER (PARTITION BY check_id ORDER BY length(rtrim(message)) DESC, message ASC) AS rn
          FROM (SELECT DISTINCT check_id, message FROM issues))
    WHERE rn <= 5
    GROUP BY check_id
)
SELECT c.check_id, c.area, c.checklist,
       CAST(coalesce(n.failed_count, 0) AS BIGINT) AS failed_count,
       CAST(coalesce(n.check_count, 0) AS BIGINT) AS check_count,
       CASE WHEN coalesce(n.failed_count, 0) > 0 THEN 'FAIL' WHEN coalesce(n.check_count, 0) > 0 THEN 'CHECK'
            ELSE 'PASS' END AS status,
       CASE WHEN coalesce(n.failed_count, 0) > 0 THEN e.example_ids END AS example_ids,
       coalesce(d.comments, 'PASS') AS comments,
       CAST(NULL AS VARCHAR) AS reviewed, CAST(NULL AS VARCHAR) AS reviewer, CAST(NULL AS VARCHAR) AS analyst_notes
FROM checks c
LEFT JOIN counts n ON c.check_id = n.check_id
LEFT JOIN examples e ON c.check_id = e.check_id
LEFT JOIN digest d ON c.check_id = d.check_id
"""

CROSS_REFERENCE_COMPONENTS_SQL = check_sql("cross_reference_components")

TRACT_SETUP_CHAIN_SQL = check_sql("tract_setup_chain")

AGREEMENT_GO_LIVE_STATUS_SQL = f"""
WITH log AS (
{LAND_QC_LOG_SQL}
),
{check_sql("agreement_go_live_status")}"""
