"""Exactly-once landing of micro-batches for ``foreachBatch`` sinks.

Structured Streaming may hand the same micro-batch to ``foreachBatch`` again
after a failure. The ledger makes the sink idempotent by batch id: a batch is
written to a fresh attempt folder and then recorded in ``_commits``; a batch
already recorded is skipped when it comes again. Readers take only recorded
attempts, pruned by partition filter, so a batch cut short is never seen and
no batch is counted twice. Nothing is deleted.

Layout: ``<folder>/parts/batch_id=<n>/attempt=<a>/`` and ``<folder>/_commits/``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

COMMIT_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("attempt", StringType(), False),
        StructField("committed_at", TimestampNTZType(), False),
    ]
)


class BatchLedger:
    """Committed micro-batches of one streaming sink under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = folder.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def is_committed(self, batch_id: int) -> bool:
        """Whether ``batch_id`` is already recorded; looks up that batch only."""
        commits = self._commits()
        return commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty()

    def committed(self) -> DataFrame | None:
        """The recorded attempt of each committed batch, as a DataFrame.

        One row per batch. It stays distributed: a stream that runs for months
        has as many rows as micro-batches, which is no list to hold in Python.
        """
        commits = self._commits()
        if commits is None:
            return None
        return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def write(self, batch: DataFrame, batch_id: int) -> bool:
        """Land one micro-batch unless it is already committed; True if written now."""
        if self.is_committed(batch_id):
            return False
        attempt = f"a{uuid.uuid4().hex}"
        batch.write.parquet(f"{self.root}/parts/batch_id={batch_id}/attempt={attempt}")
        stamp = datetime.now(timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(batch_id, attempt, stamp)], COMMIT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(f"{self.root}/_commits")
        return True

    def read(self, schema: StructType) -> DataFrame:
        """All committed rows, with the landed schema; empty before the first batch.

        A left semi join on ``(batch_id, attempt)`` keeps only recorded
        attempts; the commit side has one row per batch and is broadcast by
        Spark's own size check when small.
        """
        done = self.committed()
        if done is None:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.parquet(f"{self.root}/parts")
        chosen = stored.join(done, ["batch_id", "attempt"], "left_semi")
        return chosen.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
