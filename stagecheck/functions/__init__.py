"""Column expressions for verdicts, code keys and messages."""

from stagecheck.functions.verdict import (
    CHECK,
    FAIL,
    PASS,
    STATUSES,
    Verdict,
    all_of,
    any_of,
    missing_list,
    norm,
    lookup_key,
    probe_key,
    text,
    verdict,
)

__all__ = [
    "CHECK",
    "FAIL",
    "PASS",
    "STATUSES",
    "Verdict",
    "all_of",
    "any_of",
    "missing_list",
    "norm",
    "lookup_key",
    "probe_key",
    "text",
    "verdict",
]
