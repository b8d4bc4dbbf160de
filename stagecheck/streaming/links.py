"""Checking cross-reference links for their reverse as links keep arriving.

Arriving links are landed exactly once per micro-batch through a
``BatchLedger``. The current verdicts are the reciprocal check over every link
landed so far, so a one-way link turns PASS as soon as the batch carrying its
reverse is landed, and one whose reverse never comes stays FAIL. Because
links are only ever added, the verdict of a link can only go from FAIL to
PASS.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stagecheck.plans.land import pack as land
from stagecheck.streaming.ledger import BatchLedger


def start_link_stream(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land arriving cross-reference rows in ``sink``, each batch exactly once."""
    ledger = BatchLedger(stream.sparkSession, sink)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        ledger.write(batch.select(*land.LINK_COLUMNS), batch_id)

    writer = stream.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landed_links(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    return BatchLedger(spark, sink).read(StructType([schema[c] for c in land.LINK_COLUMNS]))


def link_verdicts(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Reciprocal verdicts over all links landed so far."""
    return land.reciprocal_links(landed_links(spark, sink, schema))
