"""Go-live status, setup chain, link counts and a client's own audit, on small hand-worked tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from oracle import differences, duckdb_over, rows_of_frame, rows_of_sql
from stagecheck.operators.links import link_counts
from stagecheck.plans.land import client, oracle, queries, readiness, setup_chain


def test_links_are_counted_each_way(spark):
    edges = [(1, 2), (1, 2), (2, 1), (3, 3), (1, 3), (None, 1), (2, None)]
    found = link_counts(spark.createDataFrame(edges, "a int, b int"), "a", "b").select("a", "b", "links", "reverse_links", "status")
    assert {tuple(r) for r in found.collect()} == {(1, 2, 2, 1, "PASS"), (2, 1, 1, 2, "PASS"), (3, 3, 1, 1, "PASS"), (1, 3, 1, 0, "FAIL")}


def test_setup_chain_names_the_first_gap(spark):
    make = spark.createDataFrame
    tables = {
        # Tract n stands on area n, whose chain breaks one piece later each time.
        "agreement_tract": make([(n, n) for n in range(1, 7)] + [(7, None), (8, 6)], "agreement_tract_id long, area_id long"),
        "area": make([(2, 30), (3, None), (4, 40), (5, 50), (6, 60)], "area_id long, area_hierarchy_id long"),
        "area_team": make([(3,), (4,), (5,), (6,), (6,), (None,)], "area_id long"),
        "area_hierarchy": make([(30, 600), (40, None), (50, 500), (60, 600)], "area_hierarchy_id long, area_geo_basin_id long"),
        "area_geo_basin": make([(500,), (600,)], "area_geo_basin_id long"),
        "area_geo_basin_formation": make([(600,), (600,), (None,)], "area_geo_basin_id long"),
    }
    found = {r["record_id"]: (r["missing"], r["status"]) for r in setup_chain.first_missing_setup(tables).collect()}
    gaps = {1: "area", 2: "team", 3: "prospect", 4: "basin", 5: "formation", 7: "area"}
    assert found == {n: (gap, "FAIL") for n, gap in gaps.items()} | {6: (None, "PASS"), 8: (None, "PASS")}


def test_agreement_status_gathers_what_hangs_on_it(spark):
    make = spark.createDataFrame
    tables = {
        "agreement": make([(1,), (2,), (3,)], "agreement_id long"),
        "agreement_tract": make([(10, 1), (20, 2), (30, None)], "agreement_tract_id long, agreement_id long"),
        "tract_doi": make([(100, 10), (300, 30)], "agreement_tract_doi_id long, agreement_tract_id long"),
        "provision": make([(11, 1), (21, 2)], "agreement_provision_id long, agreement_id long"),
        "payee": make([(111, 11)], "agreement_payee_id long, agreement_provision_id long"),
    }
    log = make(
        [
            ("Agreement", 1, "name", "PASS"), ("AgreementTract", 10, "area", "FAIL"), ("AgreementTractDOI", 100, "type", "FAIL"),
            ("AgreementPayee", 111, "type", "FAIL"), ("AgreementProvision", 21, "amount", "CHECK"), ("AgreementTractDOI", 300, "type", "FAIL"),
            ("Asset", 3, "complete", "FAIL"), ("Agreement", None, "name", "FAIL"), ("Agreement", 99, "name", "FAIL"),
        ],
        "area string, record_id long, check_id string, status string",
    )
    found = readiness.agreement_status(log, tables).select("agreement_id", "failed_count", "check_count", "failed_checks", "status")
    assert {tuple(r) for r in found.collect()} == {(1, 3, 0, 2, "FAIL"), (2, 0, 1, 0, "CHECK"), (3, 0, 0, 0, "PASS")}


@pytest.mark.parametrize(
    ("query", "sql"),
    [(setup_chain.tract_setup_chain, oracle.TRACT_SETUP_CHAIN_SQL), (readiness.agreement_go_live_status, oracle.AGREEMENT_GO_LIVE_STATUS_SQL)],
)
def test_query_matches_its_sql(spark, data_dir, query, sql):
    folder = str(data_dir / "sf0.001")
    df = query(spark, folder)
    expected, actual = rows_of_sql(duckdb_over(folder), sql, df.columns), rows_of_frame(df, df.columns)
    assert actual == expected, differences(expected, actual)


def test_client_audit_applies_the_clients_settings(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    log = client.land_client_audit(spark, folder).cache()
    assert log.select("check_id").distinct().count() == 53
    usual = queries.land_qc_log(spark, folder)
    fails = lambda df, check: df.where(f"check_id = '{check}' AND status = 'FAIL'").count()
    assert fails(log, "asset_interest_total_limit") < fails(usual, "asset_interest_total_limit")
    assert fails(log, "agreement_code_combination") <= fails(usual, "agreement_code_combination")
    same = "check_id IN ('tract_area_required', 'well_reconciliation', 'payee_owner_exists')"
    assert log.where(same).exceptAll(usual.where(same)).count() == 0
    codes = {r[0].rstrip().upper() for r in spark.read.parquet(f"{folder}/setup_entry.parquet").where("entry_type = 'COMPANY' AND company_code IS NOT NULL").select("company_code").collect()}
    interests = spark.read.parquet(f"{folder}/tract_doi.parquet").where("company_int = 1").select("owner_name").collect()
    assert fails(log, "doi_company_name_known") == sum(r[0] is None or r[0].rstrip().upper() not in codes for r in interests)


def test_client_audit_names_a_missing_table(spark, data_dir, tmp_path):
    for path in (data_dir / "sf0.001").glob("*.parquet"):
        if path.stem != "area_tract":
            (tmp_path / path.name).symlink_to(path)
    with pytest.raises(AnalysisException, match="area_tract"):
        client.land_client_audit(spark, str(tmp_path))
