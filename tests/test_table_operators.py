"""Table operators on small rows built here: repeats, NULL keys and empty inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from stagecheck.functions.verdict import norm
from stagecheck.operators import table


def by_id(df):
    return {r["record_id"]: r["status"] for r in df.collect()}


def test_not_empty_gives_one_row_either_way(spark):
    full = spark.createDataFrame([(1,), (2,)], "x long")
    empty = full.where(F.lit(False))
    assert [tuple(r) for r in table.not_empty(full, "CHECK").collect()] == [(None, "PASS", "PASS")]
    assert [tuple(r) for r in table.not_empty(empty, "CHECK", "empty").collect()] == [(None, "CHECK", "empty")]
    assert [r["status"] for r in table.not_empty(empty).collect()] == ["FAIL"]


def test_has_child_gives_one_row_per_parent(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    children = spark.createDataFrame([(1,), (1,), (1,), (3,), (None,)], "pid long")
    out = table.has_child(parents, "id", F.col("id"), children, F.col("pid"), "no child")
    assert out.count() == 3
    assert by_id(out) == {1: "PASS", 2: "FAIL", 3: "PASS"}


def test_references_normalizes_and_fails_null_keys(spark):
    payees = spark.createDataFrame([(1, "o1 "), (2, None), (3, "O9"), (4, "O1")], "id long, owner string")
    owners = spark.createDataFrame([("O1",), ("O1",), (None,)], "owner string")
    out = table.references(payees, "id", norm("owner"), owners, norm("owner"), "unknown")
    assert by_id(out) == {1: "PASS", 2: "FAIL", 3: "FAIL", 4: "PASS"}


def test_matches_lookup_with_sentinels(spark):
    tracts = spark.createDataFrame([(1, None, "A"), (2, 0, None), (3, 5, "A"), (4, 7, "b ")], "id long, twp int, blk string")
    grid = spark.createDataFrame([(0, "A"), (0, "NULL"), (0, "A"), (7, "B")], "twp int, blk string")
    keys = [F.coalesce(F.col("twp"), F.lit(0)), norm(F.coalesce(F.col("blk"), F.lit("NULL")))]
    out = table.matches_lookup(tracts, "id", keys, grid, keys, "not on grid")
    assert out.count() == 4
    assert by_id(out) == {1: "PASS", 2: "PASS", 3: "FAIL", 4: "PASS"}


def test_has_child_roles_one_child_fills_both_and_first_missing_is_named(spark):
    tracts = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    doi = spark.createDataFrame(
        [(1, "LESSOR", 1), (2, "LESSOR", 0), (2, "lessor ", 0), (2, "LESSOR", 0), (3, "WI", 1), (None, "LESSOR", 1)],
        "tid long, kind string, company int",
    )
    roles = [("lessor interest", norm("kind") == "LESSOR"), ("company interest", F.col("company") == 1)]
    out = {r["record_id"]: (r["status"], r["message"]) for r in table.has_child_roles(tracts, "id", "id", doi, "tid", roles).collect()}
    assert out == {
        1: ("PASS", "PASS"),
        2: ("FAIL", "no company interest"),
        3: ("FAIL", "no lessor interest"),
        4: ("FAIL", "no lessor interest"),
    }


def test_child_sum_equals_exact_and_null_tolerant(spark):
    d = Decimal
    parents = spark.createDataFrame([(1, d("100.00")), (2, d("100.00")), (3, d("100.00")), (4, None), (5, d("1.00"))], "id long, total decimal(18,2)")
    children = spark.createDataFrame(
        [(1, d("60.00")), (1, d("40.00")), (2, d("60.00")), (2, d("39.99")), (3, None), (4, d("5.00"))],
        "pid long, amount decimal(18,2)",
    )
    out = table.child_sum_equals(parents, "id", "total", children, "pid", "amount")
    got = {r["record_id"]: (r["status"], r["child_total"]) for r in out.collect()}
    assert got == {1: ("PASS", d("100.00")), 2: ("FAIL", d("99.99")), 3: ("PASS", None), 4: ("PASS", d("5.00"))}


def test_no_duplicates_null_equals_null_but_not_zero(spark):
    d = Decimal
    rows = [(7, 1, None), (9, 1, None), (10, 1, d(0)), (11, 2, d("0.5")), (12, 2, d("0.50"))]
    df = spark.createDataFrame(rows, "id long, well long, ri decimal(18,8)")
    out = {r["record_id"]: (r["rows"], r["status"]) for r in table.no_duplicates(df, "id", ["well", "ri"]).collect()}
    assert out == {7: (2, "FAIL"), 10: (1, "PASS"), 11: (2, "FAIL")}


def test_manual_ignores_its_anchor(spark):
    empty = spark.createDataFrame([], "x long")
    assert [tuple(r) for r in table.manual(empty, "look").collect()] == [(None, "CHECK", "look")]
