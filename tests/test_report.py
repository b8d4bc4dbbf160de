"""Report goldens: whole logs of one check, condensed by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stagecheck.plans.checks import FrameCheck, Pack
from stagecheck.plans.report import checklist_report
from stagecheck.plans.review import area_summary, open_items

LOG_SCHEMA = "check_id string, area string, record_id long, record_key string, status string, message string"


def one_check_report(spark, rows):
    pack = Pack("golden", (FrameCheck("c1", "Area", "the check", (), lambda t: None),))
    log = spark.createDataFrame([("c1", "Area", rid, key, st, msg) for rid, key, st, msg in rows], LOG_SCHEMA)
    (r,) = checklist_report(log, pack).collect()
    return r["failed_count"], r["check_count"], r["status"], r["example_ids"], r["comments"]


GOLDENS = [
    ([(1, None, "PASS", "PASS"), (2, None, "PASS", "PASS")], (0, 0, "PASS", None, "PASS")),
    (
        [(10, None, "FAIL", "bb"), (9, None, "FAIL", "bb"), (9, None, "FAIL", "cccc"), (3, None, "PASS", "PASS")],
        (3, 0, "FAIL", "9; 10", "cccc\nbb"),
    ),
    ([(None, None, "CHECK", "look")], (0, 1, "CHECK", None, "look")),
    (
        [(i, None, "FAIL", m) for i, m in enumerate(["a", "bb", "ccc", "dddd", "eeeee", "ffffff"], start=1)],
        (6, 0, "FAIL", "1; 2; 3; 4; 5", "ffffff\neeeee\ndddd\nccc\nbb"),
    ),
    ([(None, None, "FAIL", "x")] + [(i, None, "FAIL", "x") for i in range(1, 7)], (7, 0, "FAIL", "1; 2; 3; 4; 5", "x")),
    ([(1, None, "FAIL", "b"), (2, None, "FAIL", "a")], (2, 0, "FAIL", "1; 2", "a\nb")),
    ([], (0, 0, "PASS", None, "PASS")),
    (
        [(None, "W9", "FAIL", "feed only"), (None, "W10", "FAIL", "feed only"), (4, None, "FAIL", "missing"), (None, None, "FAIL", "no key")],
        (4, 0, "FAIL", "4; W10; W9", "feed only\nmissing\nno key"),
    ),
    ([(2, None, "FAIL", "ab  "), (3, None, "FAIL", "abc"), (1, None, "CHECK", "zz")], (2, 1, "FAIL", "2; 3", "abc\nab  \nzz")),
]


@pytest.mark.parametrize("rows,expected", GOLDENS)
def test_report_goldens(spark, rows, expected):
    assert one_check_report(spark, rows) == expected


def test_report_has_a_row_for_every_check_and_numeric_id_order(spark):
    checks = tuple(FrameCheck(f"c{i}", "A", f"check {i}", (), lambda t: None) for i in range(3))
    log = spark.createDataFrame(
        [("c0", "A", 100, None, "FAIL", "m"), ("c0", "A", 20, None, "FAIL", "m"), ("c0", "A", 3, None, "FAIL", "m")], LOG_SCHEMA
    )
    got = {r["check_id"]: (r["status"], r["example_ids"]) for r in checklist_report(log, Pack("p", checks)).collect()}
    assert got == {"c0": ("FAIL", "3; 20; 100"), "c1": ("PASS", None), "c2": ("PASS", None)}


def test_open_items_and_area_summary(spark):
    log = spark.createDataFrame(
        [
            ("c1", "A", 1, None, "FAIL", "x"),
            ("c1", "A", 1, None, "FAIL", "y"),
            ("c2", "A", 1, None, "FAIL", "x"),
            ("c2", "A", 2, None, "PASS", "PASS"),
            ("c3", "B", None, None, "CHECK", "look"),
        ],
        LOG_SCHEMA,
    )
    assert open_items(log).count() == 4
    got = {(r["area"], r["status"]): (r["rows_logged"], r["records"], r["checks"]) for r in area_summary(log).collect()}
    assert got == {("A", "FAIL"): (3, 1, 2), ("A", "PASS"): (1, 1, 1), ("B", "CHECK"): (1, 0, 1)}
    assert open_items(log.where(F.col("status") == "PASS")).count() == 0
