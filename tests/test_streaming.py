"""Streaming sinks land each batch once, and live verdicts equal the batch ones."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from stagecheck.plans.land import pack as land
from stagecheck.sources.schemas import ACCTG_WELL, ASSET, CROSS_REFERENCE
from stagecheck.streaming.feeds import start_summary_stream, well_verdicts
from stagecheck.streaming.ledger import BatchLedger
from stagecheck.streaming.links import link_verdicts, start_link_stream


def test_ledger_skips_a_batch_it_already_landed(spark, scratch):
    ledger = BatchLedger(spark, scratch)
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert ledger.write(batch, 0) is True
    assert ledger.write(batch, 0) is False
    assert ledger.write(batch.limit(1), 1) is True
    assert ledger.read(batch.schema).count() == 3


def feed_rows():
    base = datetime(2026, 11, 20, 8, 0)
    d = Decimal
    return [
        ("W1", d(1), None, None, None, None, None, None, base),
        ("W1", d(1), None, None, None, None, None, None, base),  # exact repeat
        ("W2", d("0.5"), None, None, None, None, None, None, base + timedelta(days=3)),
        ("W2", d("0.5"), None, None, None, None, None, None, base - timedelta(days=4)),  # late row
        ("W9", d(1), None, None, None, None, None, None, base),
        (None, d(1), None, None, None, None, None, None, base),
        ("W3 ", d(2), None, None, None, None, None, None, base + timedelta(days=1)),
    ]


def test_well_stream_equals_batch_reconciliation(spark, scratch):
    d = Decimal
    assets = spark.createDataFrame(
        [
            (1, "W1", "a", None, None, None, None, None, d(1), None, None, None, None, None, None),
            (2, "W2", "b", None, None, None, None, None, d("0.25"), None, None, None, None, None, None),
            (3, "w3", "c", None, None, None, None, None, d(2), None, None, None, None, None, None),
            (4, "W4", "d", None, None, None, None, None, None, None, None, None, None, None, None),
        ],
        ASSET,
    )
    feed = spark.createDataFrame(feed_rows(), ACCTG_WELL)
    inbox = f"{scratch}/inbox"
    for i, row_ in enumerate(feed_rows()):
        spark.createDataFrame([row_], ACCTG_WELL).coalesce(1).write.mode("append").parquet(inbox)
        if i == 3:
            stream = spark.readStream.schema(ACCTG_WELL).option("maxFilesPerTrigger", 2).parquet(inbox)
            start_summary_stream(stream, land.well_summary, f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    stream = spark.readStream.schema(ACCTG_WELL).option("maxFilesPerTrigger", 2).parquet(inbox)
    start_summary_stream(stream, land.well_summary, f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    live = well_verdicts(spark, assets, f"{scratch}/sink", ACCTG_WELL)
    batch = land.well_reconciliation({"asset": assets, "acctg_well": feed})
    key = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert key(live) == key(batch)
    assert len(live.where(F.col("record_id").isNull()).collect()) == 2


def test_links_clear_when_the_reverse_arrives(spark, scratch):
    inbox, sink, ck = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ck"
    first = [(1, "AGR", 10, None, "AST", 20, None), (2, "AGR", 11, None, "AST", 21, None)]
    second = [(3, "AST", 20, 0, "AGR", 10, 0)]
    spark.createDataFrame(first, CROSS_REFERENCE).write.mode("append").parquet(inbox)
    start_link_stream(spark.readStream.schema(CROSS_REFERENCE).parquet(inbox), sink, ck).awaitTermination()
    early = {r["record_id"]: r["status"] for r in link_verdicts(spark, sink, CROSS_REFERENCE).collect()}
    assert early == {1: "FAIL", 2: "FAIL"}
    spark.createDataFrame(second, CROSS_REFERENCE).write.mode("append").parquet(inbox)
    start_link_stream(spark.readStream.schema(CROSS_REFERENCE).parquet(inbox), sink, ck).awaitTermination()
    late = {r["record_id"]: r["status"] for r in link_verdicts(spark, sink, CROSS_REFERENCE).collect()}
    assert late == {1: "PASS", 2: "FAIL", 3: "PASS"}
