"""Reconciliation, reciprocal links and components against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagecheck.functions.verdict import norm
from stagecheck.operators.links import components, reciprocal
from stagecheck.operators.reconcile import diff_tables, merge_summaries, reconcile_summary, summarize_feed


def well_case(spark, assets, feed):
    a = spark.createDataFrame(assets, "id long, num string, wi decimal(18,8)")
    f = spark.createDataFrame(feed, "num string, wi decimal(18,8)")
    summary = summarize_feed(f, norm("num"), [("wi", F.col("wi"))], nulls="zero")
    out = reconcile_summary(a, "id", norm("num"), [("wi", F.col("wi"))], summary, nulls="zero")
    return {(r["record_id"], r["record_key"], r["status"], r["message"]) for r in out.collect()}


def test_reconcile_zero_policy(spark):
    d = Decimal
    got = well_case(
        spark,
        [(1, "W1", None), (2, "W2", d("0.5")), (3, "w3 ", d(1)), (4, None, d(1)), (5, "W5", d(1))],
        [("W1", d(0)), ("W2", d("0.25")), ("W3", d(1)), ("W3", d(1)), ("W9", d(1)), ("W8", None), (None, d(1)), (None, d(2))],
    )
    assert got == {
        (1, None, "PASS", "PASS"),
        (2, None, "FAIL", "unequal: wi"),
        (3, None, "PASS", "PASS"),
        (4, None, "FAIL", "missing from the feed"),
        (5, None, "FAIL", "missing from the feed"),
        (None, "W9", "FAIL", "in the feed only"),
        (None, "W8", "FAIL", "in the feed only"),
        (None, None, "FAIL", "feed rows without a key"),
    }


def test_reconcile_any_differing_feed_row_fails(spark):
    d = Decimal
    got = well_case(spark, [(1, "W1", d(1))], [("W1", d(1)), ("W1", d(2))])
    assert got == {(1, None, "FAIL", "unequal: wi")}


def test_reconcile_empty_feed_fails_every_target(spark):
    d = Decimal
    got = well_case(spark, [(1, "W1", d(1)), (2, None, None)], [])
    assert {r[2] for r in got} == {"FAIL"} and len(got) == 2


def test_reconcile_ignore_policy_on_names(spark):
    owners = spark.createDataFrame([(1, "O1", "Smith"), (2, "O2", None), (3, "O3", "Jones"), (4, "O4", "Ann")], "id long, num string, name string")
    feed = spark.createDataFrame([("O1", "SMITH "), ("O2", "X"), ("O3", "Jonas"), ("O4", None)], "num string, name string")
    summary = summarize_feed(feed, norm("num"), [("name", norm("name"))], nulls="ignore")
    out = reconcile_summary(owners, "id", norm("num"), [("name", norm("name"))], summary, nulls="ignore", labels=["owner name"])
    got = {r["record_id"]: (r["status"], r["message"]) for r in out.collect()}
    assert got == {1: ("PASS", "PASS"), 2: ("PASS", "PASS"), 3: ("FAIL", "owner name JONES differs from feed JONAS"), 4: ("PASS", "PASS")}


def test_summaries_of_pieces_merge_to_the_whole(spark):
    d = Decimal
    rows = [("W1", d(1)), ("W1", d(3)), ("W2", None), ("W1", d(2)), ("W2", d(5))]
    feed = spark.createDataFrame(rows, "num string, wi decimal(18,8)")
    whole = summarize_feed(feed, norm("num"), [("wi", F.col("wi"))])
    pieces = summarize_feed(feed.where(F.col("wi") > 1), norm("num"), [("wi", F.col("wi"))]).unionByName(
        summarize_feed(feed.where(~(F.col("wi") > 1) | F.col("wi").isNull()), norm("num"), [("wi", F.col("wi"))])
    )
    merged = merge_summaries(pieces.unionByName(pieces), ["wi"])
    key = lambda df: sorted(tuple(r)[:3] for r in df.select("_key", "min_wi", "max_wi").collect())
    assert key(merged) == key(whole)


def test_diff_tables_sides(spark):
    s = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None)], "k long, v double")
    t = spark.createDataFrame([(2, 2.5), (3, None), (4, 1.0)], "k long, v double")
    got = {r["k"]: (r["side"], r["status"]) for r in diff_tables(s, t, "k", ["v"]).collect()}
    assert got == {1: ("source", "FAIL"), 2: (None, "FAIL"), 3: (None, "PASS"), 4: ("target", "FAIL")}


def test_reciprocal_links(spark):
    rows = [
        (1, "AGR", 10, None, "AST", 20, 0),
        (2, "ast ", 20, 0, "agr", 10, 0),
        (3, "AGR", 11, 5, "AST", 21, None),
        (4, "AGR", 12, None, "AGR", 12, None),
        (5, None, 13, None, None, 13, None),
        (6, "AGR", 10, None, "AST", 20, 0),
    ]
    links = spark.createDataFrame(rows, "id long, pt string, pid long, ptr long, ct string, cid long, ctr long")
    end = lambda p: [norm(f"{p}t"), F.col(f"{p}id"), F.coalesce(F.col(f"{p}tr"), F.lit(0).cast("bigint"))]
    got = {r["id"]: r["status"] for r in reciprocal(links, end("p"), end("c"), ["id"]).collect()}
    assert got == {1: "PASS", 2: "PASS", 3: "FAIL", 4: "PASS", 5: "FAIL", 6: "PASS"}


def brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_components_match_union_find(spark, edges):
    pairs = [(f"N{a:02d}", f"N{b:02d}") for a, b in edges]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r["node"]: (r["component_id"], r["component_size"]) for r in components(df).collect()}
    assert got == brute_components(pairs)


def test_components_long_chain_and_hub(spark):
    rng = random.Random(7)
    chain = [(f"C{i:04d}", f"C{i + 1:04d}") for i in range(300)]
    rng.shuffle(chain)
    hub = [("H0000", f"L{i:04d}") for i in range(200)]
    pairs = chain + hub + [("X", "X")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r["node"]: (r["component_id"], r["component_size"]) for r in components(df).collect()}
    assert got == brute_components(pairs)
