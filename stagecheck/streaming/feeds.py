"""Continuous reconciliation of accounting extracts as their rows arrive.

Each micro-batch of the extract is reduced on arrival to its per-key summary
(minimum and maximum of each compared value, see ``operators.reconcile``) and
landed exactly once through a ``BatchLedger``. The current verdicts are the
batch reconciliation of the target table against the merge of all landed
summaries. Min and max do not care about order or repetition, so rows that
arrive late (an older ``extracted_at`` than rows already seen) are merged like
any other and exact repeats change nothing; no watermark is set, because no
row may be dropped. The state kept is one summary row per key and batch,
never the raw rows, and the merge is an aggregation with partial combine.

Restarting with the same checkpoint folder resumes from the last processed
input: Structured Streaming records the offsets, and the ledger ignores a
batch that was already landed before the stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stagecheck.operators.reconcile import merge_summaries
from stagecheck.plans.land import pack as land
from stagecheck.plans.land.params import WELL_PAIRS
from stagecheck.streaming.ledger import BatchLedger


def start_summary_stream(
    stream: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land per-batch summaries of a streaming extract in ``sink``."""
    ledger = BatchLedger(stream.sparkSession, sink)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        ledger.write(summarize(batch), batch_id)

    writer = stream.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def summary_schema(summarize: Callable[[DataFrame], DataFrame], spark: SparkSession, feed_schema: StructType) -> StructType:
    return summarize(spark.createDataFrame([], feed_schema)).schema


def merged_summary(
    spark: SparkSession, sink: str, schema: StructType, value_names: Sequence[str]
) -> DataFrame:
    """The summary of every row landed so far (empty before the first batch)."""
    return merge_summaries(BatchLedger(spark, sink).read(schema), value_names)


def well_verdicts(spark: SparkSession, assets: DataFrame, sink: str, feed_schema: StructType) -> DataFrame:
    """Well reconciliation against everything the well extract stream has delivered."""
    schema = summary_schema(land.well_summary, spark, feed_schema)
    summary = merged_summary(spark, sink, schema, [f for _, f in WELL_PAIRS])
    return land.reconcile_wells(
        assets.select("asset_id", "asset_number", *[w for w, _ in WELL_PAIRS]), summary
    )


def owner_verdicts(spark: SparkSession, owners: DataFrame, sink: str, feed_schema: StructType) -> DataFrame:
    """Owner reconciliation against the owner extract stream; empty until a row arrives."""
    schema = summary_schema(land.owner_summary, spark, feed_schema)
    summary = merged_summary(spark, sink, schema, ["owner_name"])
    verdicts = land.reconcile_owners(owners.select("owner_id", "owner_number", "owner_name"), summary)
    return verdicts.where(summary.exists())
