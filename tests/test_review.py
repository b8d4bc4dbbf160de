"""Comparing reruns and carrying sign-offs, on small logs made up for the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from stagecheck.plans.land import build_pack, queries
from stagecheck.plans.land.params import ClientCodes
from stagecheck.plans.review import SIGN_OFF_SCHEMA, rerun_delta, sign_off

from planning import plan_text

LOG = "check_id string, area string, record_id long, record_key string, status string, message string"


def test_rerun_delta_fixes_every_column(spark):
    before = [
        ("a", "X", 1, None, "FAIL", "old"),
        ("a", "X", 2, None, "FAIL", "gone"),
        ("a", "X", 3, "k", "CHECK", "look"),
        ("a", "X", 4, None, "PASS", "PASS"),
        ("b", "Y", None, None, "FAIL", "empty"),
    ]
    after = [
        ("a", "X", 1, None, "CHECK", "new text"),
        ("a", "X", 2, None, "PASS", "PASS"),
        ("a", "X", 3, "other", "CHECK", "look"),
        ("a", "X", 4, None, "FAIL", "broke"),
        ("b", "Y", None, None, "FAIL", "empty"),
    ]
    delta = rerun_delta(spark.createDataFrame(before, LOG), spark.createDataFrame(after, LOG))
    assert delta.columns == ["check_id", "record_id", "record_key", "area", "status_before", "status_after", "change", "message"]
    assert {tuple(r) for r in delta.collect()} == {
        ("a", 1, None, "X", "FAIL", "CHECK", "open", "new text"),
        ("a", 2, None, "X", "FAIL", None, "fixed", "gone"),
        ("a", 3, "k", "X", "CHECK", None, "fixed", "look"),
        ("a", 3, "other", "X", None, "CHECK", "new", "look"),
        ("a", 4, None, "X", None, "FAIL", "new", "broke"),
        ("b", None, None, "Y", "FAIL", "FAIL", "open", "empty"),
    }


def test_the_latest_sign_off_is_carried_and_shows_a_changed_status(spark):
    report = spark.createDataFrame([("a", "X", "PASS"), ("b", "X", "FAIL"), ("c", "W", "PASS")], "check_id string, area string, status string")
    first, second = datetime(2026, 1, 1), datetime(2026, 2, 1)
    entries = [
        ("a", "N", "ann", first, "wait", "FAIL"),
        ("a", "Y", "bo", second, "done", "PASS"),
        ("b", "Y", "ann", first, "fine", "PASS"),
    ]
    got = sign_off(report, spark.createDataFrame(entries, SIGN_OFF_SCHEMA))
    assert [tuple(r) for r in got.collect()] == [
        ("c", "W", "PASS", None, None, None, None, None),
        ("a", "X", "PASS", "Y", "bo", second, "done", True),
        ("b", "X", "FAIL", "Y", "ann", first, "fine", False),
    ]


def test_a_client_sets_its_own_codes(spark):
    own = build_pack(ClientCodes(company_codes=("ACME",), payment_types=("FEE",)))
    doi = spark.createDataFrame([(1, "acme ", 1), (2, "BRASSHORN", 1)], "agreement_tract_doi_id long, owner_name string, company_int int")
    judged = lambda pack: [r["status"] for r in pack["doi_company_name_known"].frame({"tract_doi": doi}).orderBy("record_id").collect()]
    assert (judged(own), judged(build_pack())) == (["PASS", "FAIL"], ["FAIL", "PASS"])
    provision = spark.createDataFrame([(1, "FEE"), (2, "ROY")], "agreement_provision_id long, agreement_provision_type_code string")
    payee = spark.createDataFrame([], "agreement_provision_id long")
    rows = own["payment_has_payee"].frame({"provision": provision, "payee": payee}).collect()
    assert [(r["record_id"], r["status"]) for r in rows] == [(1, "FAIL")]


def test_the_log_is_read_from_its_stored_run(spark, data_dir):
    log = queries.land_qc_log(spark, str(data_dir / "sf0.001"))
    assert plan_text(log.where(F.col("status") == "FAIL")).count("FileScan") == 1
