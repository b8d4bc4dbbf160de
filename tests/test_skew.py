"""Results stay whole and right when one key holds a third of the rows."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stagecheck.functions.verdict import norm
from stagecheck.operators import table
from stagecheck.operators.links import _key, _lowest, reciprocal
from stagecheck.operators.reconcile import reconcile_summary, summarize_feed

from planning import plan_text


def test_hot_parent_in_child_roles(spark):
    # Made-up division-of-interest rows: tract 1 carries a third of them.
    rows = [(1, "WI", 0)] * 3000 + [(i % 500 + 2, "LESSOR" if i % 3 else "WI", i % 2) for i in range(6000)]
    doi = spark.createDataFrame(rows, "tid long, kind string, company int").repartition(7)
    tracts = spark.range(0, 505).withColumnRenamed("id", "tid")
    roles = [("lessor interest", norm("kind") == "LESSOR"), ("company interest", F.col("company") == 1)]
    out = table.has_child_roles(tracts, "tid", "tid", doi, "tid", roles)
    got = {r["record_id"]: r["message"] for r in out.collect()}
    assert len(got) == 505 and out.count() == 505
    lessor = {t for t, k, _ in rows if k == "LESSOR"}
    company = {t for t, _, c in rows if c == 1}
    for t in range(505):
        expected = "no lessor interest" if t not in lessor else ("no company interest" if t not in company else "PASS")
        assert got[t] == expected


def test_hot_and_null_keys_in_reconciliation(spark):
    d = Decimal
    # Made-up wells: a third share one number, and a third have none.
    assets = [(i, "HOT" if i < 300 else (None if i < 600 else f"W{i}"), d(1)) for i in range(900)]
    feed = [("HOT", d(1))] * 50 + [(f"W{i}", d(1) if i % 5 else d(2)) for i in range(600, 950)]
    a = spark.createDataFrame(assets, "id long, num string, wi decimal(18,8)")
    f = spark.createDataFrame(feed, "num string, wi decimal(18,8)")
    summary = summarize_feed(f, norm("num"), [("wi", F.col("wi"))])
    out = reconcile_summary(a, "id", norm("num"), [("wi", F.col("wi"))], summary)
    statuses = Counter((r["record_id"] is None, r["status"]) for r in out.collect())
    unequal = sum(1 for i in range(600, 900) if i % 5 == 0)
    assert statuses[(False, "PASS")] == 300 + (300 - unequal)
    assert statuses[(False, "FAIL")] == 300 + unequal
    assert statuses[(True, "FAIL")] == 50


@pytest.fixture
def small_partitions(spark):
    """Joins shuffle both sides, and partitions of a few kilobytes already count as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_hot_node_is_split_in_the_component_joins(spark, small_partitions):
    # Made-up links: two thirds of the larger ends hang on node 0.
    ids = spark.range(1, 60_000, numPartitions=8)
    edges = ids.select(F.col("id").alias("hi"), F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") - 1).alias("lo"))
    joined = edges.withColumn("node", _key("lo")).join(_lowest(edges).drop("hi"), "node", "left")
    joined.collect()
    assert "skew=true" in plan_text(joined)


def test_a_repeated_link_is_split(spark, small_partitions):
    # Made-up links: two thirds of the rows are the same link, whose reverse is there once.
    ids = spark.range(0, 60_000, numPartitions=8)
    hot = F.col("id") % 3 > 0
    links = ids.select("id", F.when(hot, 1).otherwise(F.col("id") + 10).alias("a"), F.when(hot, 2).otherwise(F.col("id") + 11).alias("b"))
    links = links.union(spark.createDataFrame([(-1, 2, 1)], "id long, a long, b long"))
    judged = reciprocal(links, [F.col("a")], [F.col("b")], ["id"])
    assert Counter(r["status"] for r in judged.collect()) == {"PASS": 40_001, "FAIL": 20_000}
    assert "skew=true" in plan_text(judged)
