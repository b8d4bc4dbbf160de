"""Publishing an audit run for review: the stored log and the report file.

Layout under the export folder:

* ``log/`` Parquet, partitioned by ``run_id`` and ``status``, so a reader of
  one run's failures opens only those folders;
* ``report/run_id=<run>/write_id=<write>/`` the report as one CSV file with a
  header row, quoted so cells with newlines, commas and quotes read back
  unchanged;
* ``_writes/`` one small record per completed write of a run.

Every write of a run gets a new ``write_id`` and is recorded in ``_writes``
only after both the log and the report are stored. Readers take the run's
latest recorded write, so writing a run again replaces what readers see,
while nothing already stored is deleted or rewritten and a write cut short
is never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from stagecheck.plans.checks import LOG_COLUMNS
from stagecheck.plans.report import REPORT_COLUMNS, SIGN_OFF_COLUMNS
from stagecheck.plans.suite import AuditRun
from stagecheck.sources.storage import write_split

WRITES_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("write_id", StringType(), False),
        StructField("written_at", TimestampNTZType(), False),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("check_id", StringType()),
        StructField("area", StringType()),
        StructField("checklist", StringType()),
        StructField("failed_count", LongType()),
        StructField("check_count", LongType()),
        StructField("status", StringType()),
        StructField("example_ids", StringType()),
        StructField("comments", StringType()),
        StructField("guidance", StringType()),
        *[StructField(c, StringType()) for c in SIGN_OFF_COLUMNS],
    ]
)

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _root(folder: str) -> str:
    return folder.rstrip("/")


def write_run(run: AuditRun, report: DataFrame | Callable[[DataFrame], DataFrame], folder: str) -> str:
    """Store a run's log and report; returns the id of this write.

    A ``report`` can also be a function of the log. It gets the log as stored, so nothing is audited twice.
    """
    spark = run.log.sparkSession
    root = _root(folder)
    write_id = f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    write_split(run.log.withColumn("write_id", F.lit(write_id)), f"{root}/log", ["run_id", "status"])
    if callable(report):
        report = report(written_log(spark, root, run.run_id, write_id))
    # The report has one row per check of the pack, so one output file is safe.
    (
        report.select(*[F.col(f.name) if f.name in report.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in REPORT_SCHEMA.fields])
        .coalesce(1)
        .write.options(**CSV_OPTIONS)
        .csv(f"{root}/report/run_id={run.run_id}/write_id={write_id}")
    )
    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(run.run_id, write_id, stamp)], WRITES_SCHEMA).coalesce(1).write.mode("append").json(
        f"{root}/_writes"
    )
    return write_id


def latest_write(spark: SparkSession, folder: str, run_id: str) -> str | None:
    """The id of the run's most recent completed write, if any."""
    try:
        writes = spark.read.schema(WRITES_SCHEMA).json(f"{_root(folder)}/_writes")
    except AnalysisException:
        return None
    row = (
        writes.where(F.col("run_id") == run_id)
        .orderBy(F.col("written_at").desc(), F.col("write_id").desc())
        .select("write_id")
        .first()
    )
    return row["write_id"] if row else None


def written_log(spark: SparkSession, folder: str, run_id: str, write_id: str) -> DataFrame:
    """The log of one write of a run (partition-pruned to the run)."""
    stored = spark.read.parquet(f"{_root(folder)}/log")
    return stored.where((F.col("run_id") == run_id) & (F.col("write_id") == write_id)).select("run_id", "checked_at", *LOG_COLUMNS)


def read_log(spark: SparkSession, folder: str, run_id: str) -> DataFrame:
    """The stored log of a run as last written."""
    write_id = latest_write(spark, folder, run_id)
    if write_id is None:
        raise FileNotFoundError(f"no completed write of run {run_id} under {folder}")
    return written_log(spark, folder, run_id, write_id)


def read_report(spark: SparkSession, folder: str, run_id: str) -> DataFrame:
    """The stored report of a run as last written."""
    write_id = latest_write(spark, folder, run_id)
    if write_id is None:
        raise FileNotFoundError(f"no completed write of run {run_id} under {folder}")
    path = f"{_root(folder)}/report/run_id={run_id}/write_id={write_id}"
    return spark.read.schema(REPORT_SCHEMA).options(**CSV_OPTIONS).csv(path)


__all__ = ["REPORT_COLUMNS", "read_log", "read_report", "write_run", "latest_write"]
