"""When each well starts or stops agreeing with accounting, as its extracts arrive.

An extract replaces all older ones, so a well's verdict changes only at some of
them. Keyed state holds, per well, which extracts agreed. Arriving rows give out
only what they change: ``change`` is 1 for a verdict that now starts at a time
and -1 for one given out before that a late row has overtaken. Added up, the
changes are the current history, whatever the order and batching of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from stagecheck.functions.verdict import FAIL, PASS, all_of, norm
from stagecheck.plans.land.params import WELL_PAIRS
from stagecheck.streaming.ledger import BatchLedger

CHANGES = "record_id bigint, changed_at string, status string, change int"
HISTORY = "extracted_at array<string>, agrees array<boolean>"

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def turning_points(agreed: dict[str, bool]) -> set[tuple[str, str]]:
    """The extracts, with their status, at which the verdict differs from the one before; the first one counts."""
    out, before = set(), None
    for at, agrees in sorted(agreed.items()):
        if agrees != before:
            out.add((at, PASS if agrees else FAIL))
        before = agrees
    return out


class VerdictHistory(StatefulProcessor):
    """State of one well: whether all its rows of each extract agree. Repeated rows change nothing."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.history = handle.getValueState("history", HISTORY)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stored = self.history.get()
        before = dict(zip(*stored)) if stored else {}
        after = dict(before)
        for batch in rows:
            for at, agrees in zip(batch["extracted_at"], batch["agrees"]):
                after[at] = after.get(at, True) and bool(agrees)
        if after == before:
            return
        self.history.update((list(after), list(after.values())))
        old, new = turning_points(before), turning_points(after)
        changes = [(key[0], *point, -1) for point in sorted(old - new)] + [(key[0], *point, 1) for point in sorted(new - old)]
        if changes:
            yield pd.DataFrame(changes, columns=["record_id", "changed_at", "status", "change"])

    def close(self) -> None:
        pass


def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per well and extract of each batch, so that a well with very many rows sends few."""
    for batch in batches:
        yield batch.groupby(["record_id", "extracted_at"], as_index=False)["agrees"].min()


def compared_wells(feed: DataFrame, assets: DataFrame) -> DataFrame:
    """``record_id, extracted_at, agrees`` for every feed row of a known well; NULL figures count as 0."""
    wells = assets.select("asset_id", norm("asset_number").alias("number"), *[F.coalesce(F.col(w), F.lit(0)).alias(f"own_{f}") for w, f in WELL_PAIRS])
    agrees = all_of(F.coalesce(F.col(f), F.lit(0)) == F.col(f"own_{f}") for _, f in WELL_PAIRS)
    # As text the time keeps its order and needs no time zone on its way through Python.
    at = F.col("extracted_at").cast("timestamp_ntz").cast("string").alias("extracted_at")
    return feed.join(wells, norm("well_number") == F.col("number")).select(F.col("asset_id").alias("record_id"), at, agrees.alias("agrees"))


def start_change_stream(stream: DataFrame, assets: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Land the verdict changes of a streaming well extract in ``sink``, each batch exactly once.

    Runs until the available input is worked off. Started again with the same
    checkpoint it goes on where it stopped. State is kept in RocksDB, so it
    may outgrow an executor's memory. Wells are compared with their figures
    at the time a row arrives.
    """
    spark = stream.sparkSession
    ledger = BatchLedger(spark, sink)
    compared = compared_wells(stream, assets)
    changes = compared.mapInPandas(combined, compared.schema).groupBy("record_id").transformWithStateInPandas(VerdictHistory(), CHANGES, "Update", "None")
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the query keeps the settings it starts with
    try:
        return writer.foreachBatch(lambda batch, batch_id: ledger.write(batch, batch_id) and None).start()
    finally:
        spark.conf.set(PROVIDER, before)


def verdict_changes(spark: SparkSession, assets: DataFrame, sink: str) -> DataFrame:
    """``record_id, changed_at, status``: each well's verdicts by the extract they start with.

    A well that no extract has named yet has one FAIL without a time.
    """
    landed = BatchLedger(spark, sink).read(StructType.fromDDL(CHANGES))
    current = landed.groupBy("record_id", "changed_at", "status").agg(F.sum("change").alias("change")).where("change > 0")
    history = current.select("record_id", F.col("changed_at").cast("timestamp_ntz").alias("changed_at"), "status")
    unseen = assets.select(F.col("asset_id").alias("record_id")).join(history, "record_id", "left_anti")
    return history.union(unseen.select("record_id", F.lit(None).cast("timestamp_ntz"), F.lit(FAIL)))
