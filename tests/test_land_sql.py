"""Every land check, the log and the report against independent reference SQL."""

from __future__ import annotations

import pytest

from oracle import differences, duckdb_over, rows_of_frame, rows_of_sql
from stagecheck.plans import orders
from stagecheck.plans.land import oracle, queries
from stagecheck.plans.land.pack import LAND_PACK

CHECKS = [c.check_id for c in LAND_PACK]
FOLDERS = ["sf0.001", "odd"]


def folder_of(data_dir, name):
    path = data_dir / name
    if not path.exists():
        pytest.skip(f"no {name} tables")
    return str(path)


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duckdb_over(str(data_dir / name)) for name in FOLDERS if (data_dir / name).exists()}


def compare(spark, connections, data_dir, folder, df, sql):
    cols = df.columns
    expected = rows_of_sql(connections[folder], sql, cols)
    actual = rows_of_frame(df, cols)
    assert actual == expected, differences(expected, actual)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("check_id", CHECKS)
def test_check_matches_reference_sql(spark, connections, data_dir, folder, check_id):
    path = folder_of(data_dir, folder)
    df = getattr(queries, check_id)(spark, path)
    compare(spark, connections, data_dir, folder, df, oracle.check_sql(check_id))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "name,sql",
    [
        ("land_qc_log", oracle.LAND_QC_LOG_SQL),
        ("land_qc_report", oracle.LAND_QC_REPORT_SQL),
        ("qc_open_items", oracle.QC_OPEN_ITEMS_SQL),
        ("qc_area_summary", oracle.QC_AREA_SUMMARY_SQL),
        ("cross_reference_components", oracle.CROSS_REFERENCE_COMPONENTS_SQL),
    ],
)
def test_log_and_report_match_reference_sql(spark, connections, data_dir, folder, name, sql):
    path = folder_of(data_dir, folder)
    compare(spark, connections, data_dir, folder, getattr(queries, name)(spark, path), sql)


@pytest.mark.parametrize("name", ["orders_missing_lines", "lineitem_duplicate_lines"])
def test_order_audits_match_reference_sql(spark, connections, data_dir, name):
    path = folder_of(data_dir, "sf0.001")
    compare(spark, connections, data_dir, "sf0.001", getattr(orders, name)(spark, path), orders.reference_sql(name))


def test_orders_missing_lines_counts(spark, data_dir):
    for folder, expected in (("sf0.001", 27), ("sf0.01", 257)):
        df = orders.orders_missing_lines(spark, folder_of(data_dir, folder))
        assert df.where("status = 'FAIL'").count() == expected


def test_report_has_36_rows_and_pass_iff_message_pass(spark, data_dir):
    path = folder_of(data_dir, "odd")
    log = queries.land_qc_log(spark, path)
    assert log.where("(status = 'PASS') <> (message = 'PASS') OR message IS NULL").count() == 0
    assert queries.land_qc_report(spark, path).count() == len(LAND_PACK) == 36
