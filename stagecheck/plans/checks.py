"""Declarations of audit checks and of packs of checks.

A check is an immutable declaration: what it is called, which area of the
checklist it belongs to, how a person reads it, and how to compute its
verdicts from named tables. Nothing is computed when a check is declared.

* ``RowCheck`` judges each row of one table from that row alone. Its rule is
  a Verdict of Column expressions, so the audit can evaluate every row check
  of a table in one projection of one scan.
* ``FrameCheck`` needs joins, groups or a whole table; its ``build`` returns
  a DataFrame of verdicts from the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stagecheck.functions.verdict import Verdict
from stagecheck.operators.table import apply_verdict

Tables = Mapping[str, DataFrame]

LOG_COLUMNS = ("check_id", "area", "record_id", "record_key", "status", "message")


@dataclass(frozen=True)
class RowCheck:
    """A verdict per row of one table, computed from that row's columns."""

    check_id: str
    area: str
    checklist: str
    table: str
    record_id: str
    rule: Callable[[], Verdict]
    where: Callable[[], Column] | None = None
    guidance: str = ""

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table,)

    @property
    def has_key(self) -> bool:
        return False

    def frame(self, tables: Tables) -> DataFrame:
        """The check on its own: ``record_id, status, message``."""
        where = self.where() if self.where is not None else None
        return apply_verdict(tables[self.table], self.record_id, self.rule(), where)


@dataclass(frozen=True)
class FrameCheck:
    """A verdict per subject computed with joins, groups or whole-table probes."""

    check_id: str
    area: str
    checklist: str
    reads: tuple[str, ...]
    build: Callable[[Tables], DataFrame]
    guidance: str = ""
    has_key: bool = False
    only_if_rows: str | None = None

    def frame(self, tables: Tables) -> DataFrame:
        """The check on its own, with the columns its build documents.

        With ``only_if_rows`` the check is skipped, giving no rows at all,
        while that table is empty. The test is an uncorrelated ``EXISTS``,
        which Spark evaluates once, stopping at the table's first row.
        """
        frame = self.build(tables)
        if self.only_if_rows is not None:
            frame = frame.where(tables[self.only_if_rows].exists())
        return frame


Check = RowCheck | FrameCheck


def log_rows(check: Check, tables: Tables) -> DataFrame:
    """A check's verdicts as log rows (``LOG_COLUMNS``)."""
    frame = check.frame(tables)
    key = F.col("record_key").cast("string") if check.has_key else F.lit(None).cast("string")
    return frame.select(
        F.lit(check.check_id).alias("check_id"),
        F.lit(check.area).alias("area"),
        F.col("record_id").cast("bigint").alias("record_id"),
        key.alias("record_key"),
        F.col("status"),
        F.col("message"),
    )


CHECK_LIST_SCHEMA = StructType(
    [
        StructField("check_id", StringType(), False),
        StructField("area", StringType(), False),
        StructField("checklist", StringType(), False),
        StructField("guidance", StringType(), True),
    ]
)


@dataclass(frozen=True)
class Pack:
    """An ordered set of checks, run and reported together."""

    name: str
    checks: tuple[Check, ...]
    _index: dict[str, Check] = field(default_factory=dict, compare=False, repr=False)

    def __post_init__(self) -> None:
        ids = [c.check_id for c in self.checks]
        if len(ids) != len(set(ids)):
            raise ValueError(f"pack {self.name} has repeated check ids")
        self._index.update({c.check_id: c for c in self.checks})

    def __iter__(self):
        return iter(self.checks)

    def __len__(self) -> int:
        return len(self.checks)

    def __getitem__(self, check_id: str) -> Check:
        return self._index[check_id]

    @property
    def ids(self) -> tuple[str, ...]:
        return tuple(c.check_id for c in self.checks)

    @property
    def reads(self) -> tuple[str, ...]:
        seen: dict[str, None] = {}
        for c in self.checks:
            for t in c.reads:
                seen.setdefault(t, None)
        return tuple(seen)

    def subset(self, check_ids: Sequence[str]) -> Pack:
        wanted = set(check_ids)
        return Pack(self.name, tuple(c for c in self.checks if c.check_id in wanted))

    def check_list(self, spark: SparkSession) -> DataFrame:
        """The pack's checks as a small DataFrame; its size is the pack's, not the data's."""
        rows = [(c.check_id, c.area, c.checklist, c.guidance or None) for c in self.checks]
        return spark.createDataFrame(rows, CHECK_LIST_SCHEMA)
