"""Audit runs that survive being stopped: each finished unit of work is recorded.

A run is split into units: the fused row checks of one table, or one frame
check. A unit's log rows are written to a fresh attempt folder, and only then
is a commit record naming that attempt appended to ``_commits``. Readers see
a unit exactly when its commit record exists, so its rows become visible all
together or not at all; an attempt cut short leaves files nobody reads.

Restarting the same run skips every unit already committed and runs the rest,
so the finished log equals the log of one uninterrupted run. Nothing is
deleted: partial attempts stay behind unread.

Layout: ``<folder>/units/run_id=<run>/unit=<unit>/attempt=<attempt>/`` and
``<folder>/_commits/``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import takewhile
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stagecheck.plans.checks import LOG_COLUMNS, Check, FrameCheck, Pack, RowCheck, Tables, log_rows
from stagecheck.plans.suite import fused_rows

UNITS_AT_ONCE = 4  # most units are too small to keep a cluster busy alone

COMMIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("unit", StringType(), False),
        StructField("attempt", StringType(), False),
        StructField("check_ids", ArrayType(StringType()), False),
        StructField("committed_at", TimestampNTZType(), False),
    ]
)

LOG_SCHEMA = StructType(
    [
        StructField("check_id", StringType()),
        StructField("area", StringType()),
        StructField("record_id", LongType()),
        StructField("record_key", StringType()),
        StructField("status", StringType()),
        StructField("message", StringType()),
    ]
)


@dataclass(frozen=True)
class Unit:
    """Checks written and committed together."""

    name: str
    checks: tuple[Check, ...]

    def rows(self, tables: Tables) -> DataFrame:
        first = self.checks[0]
        if isinstance(first, RowCheck):
            return fused_rows(tables[first.table], self.checks)
        return log_rows(first, tables)


def units_of(pack: Pack) -> list[Unit]:
    """The pack's units in pack order: one per table of row checks, one per frame check."""
    units: list[Unit] = []
    row_groups: dict[str, list[RowCheck]] = {}
    for check in pack:
        if isinstance(check, RowCheck):
            if check.table not in row_groups:
                row_groups[check.table] = []
                units.append(Unit(f"rows-{check.table}", ()))
            row_groups[check.table].append(check)
        elif isinstance(check, FrameCheck):
            units.append(Unit(check.check_id, (check,)))
    return [
        Unit(u.name, tuple(row_groups[u.name[len("rows-"):]])) if u.name.startswith("rows-") else u for u in units
    ]


class DurableRun:
    """One audit run whose units are recorded durably under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, pack: Pack, run_id: str):
        self.spark = spark
        self.root = folder.rstrip("/")
        self.pack = pack
        self.run_id = run_id
        self.units = units_of(pack)

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def committed(self) -> dict[str, str]:
        """Unit name to its committed attempt, for this run.

        The commit table has at most one record per unit and attempt, so it is
        bounded by the pack, not by the data; it is small enough to read here.
        """
        commits = self._commits()
        if commits is None:
            return {}
        rows = (
            commits.where(F.col("run_id") == self.run_id)
            .groupBy("unit")
            .agg(F.min("attempt").alias("attempt"))
            .collect()
        )
        return {r["unit"]: r["attempt"] for r in rows}

    def _path(self, unit: str, attempt: str) -> str:
        return f"{self.root}/units/run_id={self.run_id}/unit={unit}/attempt={attempt}"

    def run(
        self,
        tables: Tables,
        stop_before: Callable[[Unit], bool] | None = None,
    ) -> list[str]:
        """Run every unit not yet committed; returns the names of units run now.

        Units start in order, ``UNITS_AT_ONCE`` at a time. ``stop_before`` lets a
        caller end the run early, before the first unit it returns true for; a
        restart picks up from there. If a unit fails, no further one starts.
        """
        done = self.committed()
        left = takewhile(lambda unit: stop_before is None or not stop_before(unit), [u for u in self.units if u.name not in done])
        taking, committing, failed, ran = Lock(), Lock(), [], set()

        def work() -> None:
            while True:
                with taking:
                    unit = None if failed else next(left, None)
                if unit is None:
                    return
                try:
                    attempt = f"a{uuid.uuid4().hex}"
                    unit.rows(tables).write.parquet(self._path(unit.name, attempt))
                    with committing:  # writes to one folder must not overlap
                        self._commit(unit, attempt)
                    ran.add(unit.name)
                except Exception:
                    failed.append(unit.name)
                    raise

        with ThreadPoolExecutor(UNITS_AT_ONCE) as pool:
            workers = [pool.submit(work) for _ in range(UNITS_AT_ONCE)]
        for worker in workers:
            worker.result()
        return [u.name for u in self.units if u.name in ran]

    def _commit(self, unit: Unit, attempt: str) -> None:
        stamp = datetime.now(timezone.utc).replace(tzinfo=None)
        record = [(self.run_id, unit.name, attempt, [c.check_id for c in unit.checks], stamp)]
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_commits")

    def pending(self) -> list[str]:
        done = self.committed()
        return [u.name for u in self.units if u.name not in done]

    def log(self) -> DataFrame:
        """The committed rows of the run; complete once ``pending()`` is empty.

        One scan of the run's folder, pruned to the committed attempts by
        partition filter.
        """
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        keys = sorted(f"{unit}/{attempt}" for unit, attempt in done.items())
        stored = self.spark.read.parquet(f"{self.root}/units/run_id={self.run_id}")
        return stored.where(F.concat_ws("/", "unit", "attempt").isin(keys)).select(*LOG_COLUMNS)
