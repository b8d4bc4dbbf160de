"""stagecheck: audit staging data after a migration or ETL load, on Spark.

Declare checks over DataFrames, run them into a record-level PASS / FAIL /
CHECK log, and condense the log into a reviewer's checklist. Everything is
built from Spark's own DataFrame expressions, joins and aggregations.
"""

from stagecheck.functions.verdict import CHECK, FAIL, PASS, Verdict, verdict
from stagecheck.plans.checks import LOG_COLUMNS, FrameCheck, Pack, RowCheck
from stagecheck.plans.report import REPORT_COLUMNS, checklist_report
from stagecheck.plans.suite import AuditRun, audit_log, run_audit

__all__ = [
    "CHECK",
    "FAIL",
    "LOG_COLUMNS",
    "PASS",
    "REPORT_COLUMNS",
    "AuditRun",
    "FrameCheck",
    "Pack",
    "RowCheck",
    "Verdict",
    "audit_log",
    "checklist_report",
    "run_audit",
    "verdict",
]
