"""Checks, packs, audit runs, reports and the work that follows a run."""

from stagecheck.plans.checks import LOG_COLUMNS, FrameCheck, Pack, RowCheck
from stagecheck.plans.report import REPORT_COLUMNS, checklist_report
from stagecheck.plans.suite import AuditRun, audit_log, run_audit

__all__ = [
    "LOG_COLUMNS",
    "REPORT_COLUMNS",
    "AuditRun",
    "FrameCheck",
    "Pack",
    "RowCheck",
    "audit_log",
    "checklist_report",
    "run_audit",
]
