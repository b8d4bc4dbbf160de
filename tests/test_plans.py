"""Plan properties: shared scans, no Python evaluation, lazy building, stable results."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from stagecheck.plans.land.pack import LAND_PACK
from stagecheck.plans.land.queries import land_tables
from stagecheck.plans.suite import audit_log, fused_rows

from planning import plan_text


def test_row_checks_of_a_table_share_one_scan(spark, data_dir):
    tables = land_tables(spark, str(data_dir / "sf0.001"))
    tract_checks = [c for c in LAND_PACK if getattr(c, "table", None) == "agreement_tract"]
    assert len(tract_checks) == 5
    plan = plan_text(fused_rows(tables["agreement_tract"], tract_checks))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert "Exchange" not in plan


def test_no_python_evaluation_in_the_log(spark, data_dir):
    tables = land_tables(spark, str(data_dir / "sf0.001"))
    plan = plan_text(audit_log(tables, LAND_PACK))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_building_the_log_runs_no_job(spark, data_dir):
    tables = land_tables(spark, str(data_dir / "sf0.001"))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building the log")
    audit_log(tables, LAND_PACK)
    assert tracker.getJobIdsForGroup("build-only") == []
    spark.sparkContext.setJobGroup("other", "other")


def test_fused_log_equals_unfused(spark, data_dir):
    tables = land_tables(spark, str(data_dir / "odd"))
    fused = audit_log(tables, LAND_PACK, fuse=True)
    unfused = audit_log(tables, LAND_PACK, fuse=False)
    assert fused.exceptAll(unfused).count() == 0 and unfused.exceptAll(fused).count() == 0


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=13))
def test_repartitioning_the_input_changes_nothing(spark, data_dir, n):
    tables = land_tables(spark, str(data_dir / "sf0.001"))
    spread = {name: df.repartition(n) for name, df in tables.items()}
    base = audit_log(tables, LAND_PACK)
    moved = audit_log(spread, LAND_PACK)
    assert base.exceptAll(moved).count() == 0 and moved.exceptAll(base).count() == 0


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    tables = land_tables(spark, str(data_dir / "sf0.001"))
    plan = plan_text(LAND_PACK["payment_has_payee"].frame(tables))
    assert "INSET" in plan or "In(" in plan
    scan = [line for line in plan.split("\n") if "FileScan" in line and "provision.parquet" in line][0]
    assert "yes_no" not in scan and "agreement_provision_type_code" in scan


def test_null_keys_are_scattered_not_gathered(spark, data_dir):
    # Small test tables are broadcast; turn that off to see the shuffle used at scale.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = land_tables(spark, str(data_dir / "sf0.001"))
        plan = plan_text(LAND_PACK["payee_owner_exists"].frame(tables))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "hashpartitioning(_lk" in plan
    assert "xxhash64(agreement_payee_id" in plan


def test_skipped_check_gives_no_rows_while_its_table_is_empty(spark, data_dir):
    tables = land_tables(spark, str(data_dir / "sf0.001"))
    emptied = dict(tables, acctg_owner=tables["acctg_owner"].limit(0))
    assert LAND_PACK["owner_reconciliation"].frame(emptied).count() == 0
    assert LAND_PACK["owner_reconciliation"].frame(tables).count() > 0
    assert LAND_PACK["well_reconciliation"].frame(dict(tables, acctg_well=tables["acctg_well"].limit(0))).where(
        "status = 'FAIL'"
    ).count() == tables["asset"].count()
