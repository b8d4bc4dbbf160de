"""Row operators on small rows built here, odd rows included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from stagecheck.functions.verdict import norm
from stagecheck.operators import row
from stagecheck.operators.table import apply_verdict


def verdicts(spark, rows, schema, v, where=None):
    df = spark.createDataFrame(rows, schema)
    out = apply_verdict(df, "id", v, where).collect()
    return {r["record_id"]: (r["status"], r["message"]) for r in out}


def test_required_treats_empty_text_as_present(spark):
    got = verdicts(spark, [(1, "x"), (2, ""), (3, None), (4, " ")], "id long, v string", row.required("v"))
    assert got == {1: ("PASS", "PASS"), 2: ("PASS", "PASS"), 3: ("FAIL", "v is missing"), 4: ("PASS", "PASS")}


def test_complete_names_every_missing_column_in_order(spark):
    rows = [(1, "a", "b", "c"), (2, None, "b", None), (3, None, None, None)]
    got = verdicts(spark, rows, "id long, x string, y string, z string", row.complete(["x", "y", "z"]))
    assert got[1] == ("PASS", "PASS")
    assert got[2] == ("FAIL", "missing: x; z")
    assert got[3] == ("FAIL", "missing: x; y; z")


def test_tiered_complete_fails_before_checking(spark):
    schema = "id long, t int, u string, e int"
    rows = [(1, 1, "Y", 2), (2, 1, "Y", None), (3, None, "Y", None)]
    got = verdicts(spark, rows, schema, row.tiered_complete(["t", "u"], ["e"]))
    assert got[1] == ("PASS", "PASS")
    assert got[2] == ("CHECK", "refer to the source data; missing: e")
    assert got[3] == ("FAIL", "missing: t; e")


def test_populated_iff_contract_class(spark):
    schema = "id long, cls string, name string"
    rows = [(1, "CON", "x"), (2, "LSE", None), (3, "CON", None), (4, "LSE", "x"), (5, None, "x"), (6, "con ", "x"), (7, None, None)]
    v = row.populated_iff("name", norm("cls") == "CON", unknown="unknown", missing="missing", unexpected="unexpected")
    got = verdicts(spark, rows, schema, v)
    assert {k: s for k, (s, _) in got.items()} == {1: "PASS", 2: "PASS", 3: "FAIL", 4: "FAIL", 5: "FAIL", 6: "PASS", 7: "FAIL"}
    assert got[5][1] == got[7][1] == "unknown"


def test_required_unless_unknown_exemption_passes(spark):
    schema = "id long, num string, name string"
    rows = [(1, None, "ROYALTY RATE"), (2, None, None), (3, None, "Smith"), (4, None, "royalty rate  "), (5, "", "Smith")]
    v = row.required_unless("num", norm("name").isin("ROYALTY RATE", "OVERRIDE BURDEN"))
    got = verdicts(spark, rows, schema, v)
    assert {k: s for k, (s, _) in got.items()} == {1: "PASS", 2: "PASS", 3: "FAIL", 4: "PASS", 5: "PASS"}


def test_ordered_reports_only_the_first_violation(spark):
    schema = "id long, gross decimal(18,4), mineral decimal(18,4), first decimal(18,4), company decimal(18,4)"
    d = Decimal
    rows = [
        (1, d(10), d(10), d(10), d(10)),
        (2, None, None, None, None),
        (3, None, d(1), d(0), d(0)),
        (4, d(10), d(11), d(12), d(13)),
        (5, d(10), d(5), d(4), d("5.0001")),
    ]
    v = row.ordered([("mineral", "gross"), ("first", "gross"), ("company", "mineral")])
    got = verdicts(spark, rows, schema, v)
    assert got[1] == got[2] == ("PASS", "PASS")
    assert got[3] == ("FAIL", "mineral exceeds gross")
    assert got[4] == ("FAIL", "mineral exceeds gross")
    assert got[5] == ("FAIL", "company exceeds mineral")


def test_sum_at_most_is_exact_on_decimals(spark):
    schema = "id long, a decimal(18,8), b decimal(18,8)"
    d = Decimal
    rows = [(1, d(60), d(40)), (2, d(60), d("40.00000001")), (3, None, None), (4, d(100), None)]
    got = verdicts(spark, rows, schema, row.sum_at_most(["a", "b"], 100))
    assert got[1] == got[3] == got[4] == ("PASS", "PASS")
    assert got[2] == ("FAIL", "total 100.00000001 exceeds 100")


def test_digits_anchors_the_whole_value(spark):
    values = ["0012", "0012 ", None, "12", "12345", "12a4", "", " 0012", "0012\n", "٠١٢٣"]
    rows = list(enumerate(values))
    got = verdicts(spark, rows, "id long, v string", row.digits("v", 4))
    assert [got[i][0] for i in range(len(values))] == ["PASS", "PASS", "PASS"] + ["FAIL"] * 7


def test_one_of_fails_null_and_unknown(spark):
    schema = "id long, v string"
    rows = [(1, "Brasshorn "), (2, "BRASS HORN"), (3, None), (4, "BRASSHORN ENERGY"), (5, "kestrel midstream")]
    v = row.one_of(norm("v"), ["BRASSHORN", "BRASSHORN OP", "KESTREL MIDSTREAM"], F.concat(F.lit("unknown "), F.col("v")))
    got = verdicts(spark, rows, schema, v)
    assert {k: s for k, (s, _) in got.items()} == {1: "PASS", 2: "FAIL", 3: "FAIL", 4: "FAIL", 5: "PASS"}
    assert got[3][1] == "FAIL"


def test_allowed_tuple_any_null_part_fails(spark):
    schema = "id long, a string, b string"
    rows = [(1, "LSE", "ACT"), (2, "LSE", "TBD"), (3, None, "ACT"), (4, "lse ", "act")]
    v = row.allowed_tuple([norm("a"), norm("b")], [("LSE", "ACT"), ("CON", "ACT")], "no")
    got = verdicts(spark, rows, schema, v)
    assert {k: s for k, (s, _) in got.items()} == {1: "PASS", 2: "FAIL", 3: "FAIL", 4: "PASS"}


def test_where_scopes_a_check(spark):
    schema = "id long, kind string, v string"
    rows = [(1, "BN", None), (2, "ZZ", None), (3, None, None), (4, "bn ", "x")]
    got = verdicts(spark, rows, schema, row.required("v"), where=norm("kind").isin("BN"))
    assert got == {1: ("FAIL", "v is missing"), 4: ("PASS", "PASS")}
