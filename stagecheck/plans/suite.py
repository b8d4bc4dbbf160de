"""Running a pack of checks into one audit log.

The log is the union of every check's verdict rows. Row checks over the same
table are fused: one scan, one projection building an array with one struct
per applicable check, and ``inline`` to emit the rows. Spark does not share a
scan between the branches of a union by itself, so without fusion a table
with eight row checks would be read eight times. Frame checks each add one
branch; identical sub-plans in different branches (such as the same join
feeding two checks) are reused by Spark's exchange reuse.

Building a log runs nothing: it returns a lazy DataFrame.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecheck.plans.checks import LOG_COLUMNS, Check, FrameCheck, Pack, RowCheck, Tables, log_rows


def fused_rows(df: DataFrame, checks: Iterable[RowCheck]) -> DataFrame:
    """Every row check of one table from a single scan, as log rows."""
    structs = []
    scoped = False
    for check in checks:
        v = check.rule()
        entry = F.struct(
            F.lit(check.check_id).alias("check_id"),
            F.lit(check.area).alias("area"),
            F.col(check.record_id).cast("bigint").alias("record_id"),
            F.lit(None).cast("string").alias("record_key"),
            v.status.alias("status"),
            v.message.alias("message"),
        )
        if check.where is not None:
            entry = F.when(check.where(), entry)
            scoped = True
        structs.append(entry)
    entries = F.array(*structs)
    if scoped:
        entries = F.array_compact(entries)
    return df.select(F.inline(entries)).select(*LOG_COLUMNS)


def audit_log(tables: Tables, pack: Pack | Iterable[Check], fuse: bool = True) -> DataFrame:
    """The log of a pack over the tables: ``check_id, area, record_id, record_key, status, message``."""
    checks = list(pack)
    parts: list[DataFrame] = []
    if fuse:
        by_table: dict[str, list[RowCheck]] = {}
        for check in checks:
            if isinstance(check, RowCheck):
                by_table.setdefault(check.table, []).append(check)
        for table, group in by_table.items():
            parts.append(fused_rows(tables[table], group))
        parts += [log_rows(c, tables) for c in checks if isinstance(c, FrameCheck)]
    else:
        parts = [log_rows(c, tables) for c in checks]
    if not parts:
        raise ValueError("no checks to run")
    return reduce(lambda a, b: a.unionByName(b), parts)


@dataclass(frozen=True)
class AuditRun:
    """One run of a pack: its id, its time, and the stamped log."""

    run_id: str
    checked_at: datetime
    pack: Pack
    log: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        """The log without the run columns."""
        return self.log.select(*LOG_COLUMNS)


def new_run_id(at: datetime) -> str:
    return f"{at.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def run_audit(
    tables: Tables,
    pack: Pack,
    run_id: str | None = None,
    at: datetime | None = None,
    fuse: bool = True,
) -> AuditRun:
    """Stamp every log row with one run id and one run time (UTC, no zone)."""
    at = at or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    run_id = run_id or new_run_id(at)
    log = audit_log(tables, pack, fuse=fuse)
    stamped = log.select(
        F.lit(run_id).alias("run_id"),
        F.lit(at).cast("timestamp_ntz").alias("checked_at"),
        *LOG_COLUMNS,
    )
    return AuditRun(run_id, at, pack, stamped)
