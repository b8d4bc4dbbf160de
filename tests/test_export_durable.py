"""Export round trips, and runs that survive a stop."""

from __future__ import annotations

from datetime import datetime
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from stagecheck.plans.checks import FrameCheck, LOG_COLUMNS, Pack, RowCheck
from stagecheck.plans.durable import DurableRun
from stagecheck.plans.export import read_log, read_report, write_run
from stagecheck.plans.report import checklist_report
from stagecheck.plans.suite import audit_log, run_audit
from stagecheck.operators import row
from stagecheck.sources.storage import stored, write_split

from planning import plan_text

# Messages with newlines, commas and quotes, made up for the test.
AWKWARD = ['line one\nline two', 'a, b, "c"', "it's \"quoted\"\n, both"]


def awkward_pack():
    def build(t):
        df = t["things"]
        return df.select(
            F.col("id").alias("record_id"),
            F.when(F.col("id") < 3, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
            F.when(F.col("id") < 3, F.col("note")).otherwise(F.lit("PASS")).alias("message"),
        )

    return Pack(
        "awkward",
        (
            FrameCheck("notes", "Things", 'Notes, "quoted", read\nback', ("things",), build),
            RowCheck("named", "Things", "Every thing has a name", "things", "id", lambda: row.required("name")),
        ),
    )


def things(spark):
    rows = [(0, AWKWARD[0], None), (1, AWKWARD[1], "n"), (2, AWKWARD[2], "n"), (3, "ok", None)]
    return {"things": spark.createDataFrame(rows, "id long, note string, name string")}


def sorted_rows(df):
    return sorted(tuple(r) for r in df.select(*LOG_COLUMNS).collect())


def test_export_round_trips_log_and_report(spark, scratch):
    pack = awkward_pack()
    run = run_audit(things(spark), pack, run_id="r1", at=datetime(2026, 12, 1, 9, 30))
    report = checklist_report(run.log, pack, sign_off_columns=True)
    write_run(run, report, scratch)
    assert sorted_rows(read_log(spark, scratch, "r1")) == sorted_rows(run.log)
    back = {r["check_id"]: r for r in read_report(spark, scratch, "r1").collect()}
    want = {r["check_id"]: r for r in report.collect()}
    assert back.keys() == want.keys()
    for check_id, r in want.items():
        for col in ("checklist", "failed_count", "check_count", "status", "example_ids", "comments"):
            assert back[check_id][col] == r[col], col
        assert back[check_id]["reviewed"] is None


def test_writing_a_run_again_replaces_it(spark, scratch):
    pack = awkward_pack()
    first = run_audit(things(spark), pack, run_id="r2")
    write_run(first, checklist_report(first.log, pack), scratch)
    fewer = {"things": things(spark)["things"].where("id >= 2")}
    second = run_audit(fewer, pack, run_id="r2")
    write_run(second, checklist_report(second.log, pack), scratch)
    assert sorted_rows(read_log(spark, scratch, "r2")) == sorted_rows(second.log)


def test_stored_log_is_partitioned_by_run_and_status(spark, scratch):
    pack = awkward_pack()
    run = run_audit(things(spark), pack, run_id="r3")
    write_run(run, checklist_report(run.log, pack), scratch)
    plan = plan_text(read_log(spark, scratch, "r3").where("status = 'FAIL'"))
    assert "PartitionFilters: [isnotnull(run_id" in plan and "status" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_durable_run_resumes_without_repeating(spark, scratch):
    pack = awkward_pack()
    tables = things(spark)
    run = DurableRun(spark, scratch, pack, "d1")
    assert run.run(tables, stop_before=lambda unit: unit.name == "named" or unit.name.startswith("rows-")) == ["notes"]
    assert run.pending() == ["rows-things"]
    # A unit cut short leaves rows that were never committed.
    unit = run.units[1]
    unit.rows(tables).write.parquet(f"{scratch}/units/run_id=d1/unit={unit.name}/attempt=acut")
    assert sorted_rows(run.log()) == sorted_rows(audit_log(tables, pack.subset(["notes"])))
    again = DurableRun(spark, scratch, pack, "d1")
    assert again.run(tables) == ["rows-things"]
    assert again.run(tables) == []
    assert sorted_rows(again.log()) == sorted_rows(audit_log(tables, pack))


def test_runs_do_not_see_each_other(spark, scratch):
    pack = awkward_pack()
    tables = things(spark)
    DurableRun(spark, scratch, pack, "x1").run(tables)
    assert DurableRun(spark, scratch, pack, "x2").pending() == ["notes", "rows-things"]
    with pytest.raises(FileNotFoundError):
        read_log(spark, scratch, "never-written")


def test_a_split_write_needs_no_sort(spark, scratch):
    """Parts are written by files kept open, a setting that holds for this write only; a reader of one value opens one part."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    df = spark.range(0, 100, 1, 1).selectExpr("id", "if(id % 2 = 0, 'FAIL', 'PASS') AS status")
    write_split(df, f"{scratch}/split", ["status"])
    back = stored(df, "split", by=["status"])
    assert spark.conf.get(key) == before and back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect()) == sorted(spark.read.parquet(f"{scratch}/split").collect())
    plan = plan_text(back.where("status = 'FAIL'"))
    assert "status" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_a_report_is_made_from_the_stored_log(spark, scratch):
    pack, plans = awkward_pack(), []
    run = run_audit(things(spark), pack, run_id="r4")
    write_run(run, lambda log: plans.append(plan_text(log)) or checklist_report(log, pack), scratch)
    assert "FileScan parquet" in plans[0] and "Scan ExistingRDD" not in plans[0]
    want = {r["check_id"]: r["failed_count"] for r in checklist_report(run.log, pack).collect()}
    assert {r["check_id"]: r["failed_count"] for r in read_report(spark, scratch, "r4").collect()} == want


def test_units_run_side_by_side(spark, scratch):
    """Two checks that wait for each other both finish."""
    together = Barrier(2)

    def build(t):
        together.wait(timeout=60)
        return t["things"].selectExpr("id AS record_id", "'PASS' AS status", "'PASS' AS message")

    pack = Pack("pair", tuple(FrameCheck(name, "Things", name, ("things",), build) for name in ("one", "two")))
    run = DurableRun(spark, scratch, pack, "p1")
    assert run.run(things(spark)) == ["one", "two"] and run.log().count() == 8
