"""Setup-table checks join the log on request, with brute-force expected verdicts."""

from __future__ import annotations

import re
import shutil
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from stagecheck.plans.land import queries
from stagecheck.plans.land.pack import LAND_PACK
from stagecheck.plans.land.setup import SETUP_CHECKS, land_pack_for
from stagecheck.sources.reader import SchemaMismatch, read_tables
from stagecheck.sources.schemas import LAND_SCHEMAS, SETUP_SCHEMAS

D = Decimal

# Made-up setup rows. NULL keys, repeated keys, orphans, and text differing
# only in case or trailing blanks are there on purpose.
COMPANY = [(1, "brasshorn "), (2, "ACME"), (3, None), (4, "ACME")]
BASINS = [(1,), (2,), (3,), (None,)]
FORMATIONS = [(10, 1), (11, 1), (12, 3), (13, None), (14, 99)]
HIERARCHY = [(1, 1), (2, None), (3, 2)]
AREAS = [
    (1, 1, "North", "Sec 1", "north block"),
    (2, None, "South", None, "south block"),
    (3, 2, None, None, None),
    (4, 3, "East", "Sec 4", "east block"),
]
TEAMS = [(1, 1), (2, 1), (3, 4), (4, None), (5, 77)]
AREA_TRACTS = [
    (1, 1, "0001", "TX", "Harris", "legal", D("0.5")),
    (2, 1, "12", "TX", None, "legal", D("0.5")),
    (3, 4, None, None, "Dallas", "legal", None),
    (4, None, "0004 ", "OK", "Kay", "legal", D("1")),
    (5, 4, "00a1", "OK", "Kay", "legal", D("1")),
    (6, 4, "12345", "OK", "Kay", "legal", D("1")),
]
ASSET_TRACT_COLUMNS = (
    "asset_tract_id", "asset_id", "asset_tract_number", "state_abbr", "county", "twp", "twpdir", "rng", "rngdir",
    "sec", "block", "abstract", "survey", "quartering", "lot", "asset_tract_legal", "allocation_factor",
)
ASSET_TRACTS = [
    (1, 10, "0001", "TX", "Harris", None, "N", 3, "E", "1", None, None, None, None, None, "legal", D("1")),
    (2, 10, "0002", "tx", "HARRIS  ", 0, "n", 3, "e", "1", "", None, None, None, None, "LEGAL", D("1")),
    (3, 10, "0003", "TX", "Harris", 1, "N", 3, "E", "1", None, None, None, None, None, "legal", None),
    (4, None, "4", None, "Kay", None, None, None, None, None, None, None, None, None, None, None, D("1")),
    (5, None, "0005", "", "KAY", 0, None, 0, None, None, None, None, None, None, None, "", D("1")),
    (6, 11, None, "OK", "Kay", 2, "S", 4, "W", "2", None, None, None, None, None, "legal", D("1")),
]
BILL_TO_SHARE = 3  # every third provision gets a bill-to party


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SETUP_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def _ids(folder, name, column):
    return pq.read_table(f"{folder}/{name}.parquet", columns=[column]).column(column).to_pylist()


@pytest.fixture(scope="module")
def setup_folder(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("with-setup")
    for name in LAND_SCHEMAS:
        shutil.copy(data_dir / "sf0.001" / f"{name}.parquet", folder / f"{name}.parquet")
    provisions = sorted(_ids(folder, "provision", "agreement_provision_id"))
    owners = sorted(_ids(folder, "owner_master", "owner_id"))
    bill_to = [(i, p) for i, p in enumerate(provisions[::BILL_TO_SHARE])]
    bill_to += [(len(bill_to), provisions[0]), (len(bill_to) + 1, None), (len(bill_to) + 2, -5)]
    addresses = [(i, o) for i, o in enumerate(owners) if i % 4] + [(10**6, None)]
    _write(spark, folder, "company", COMPANY)
    _write(spark, folder, "provision_bill_to", bill_to)
    _write(spark, folder, "area_geo_basin", BASINS)
    _write(spark, folder, "area_geo_basin_formation", FORMATIONS)
    _write(spark, folder, "area_hierarchy", HIERARCHY)
    _write(spark, folder, "area", AREAS)
    _write(spark, folder, "area_team", TEAMS)
    _write(spark, folder, "area_tract", AREA_TRACTS)
    _write(spark, folder, "asset_tract", ASSET_TRACTS)
    _write(spark, folder, "owner_address", addresses)
    return folder


def _has(parents, children):
    kids = {c for c in children if c is not None}
    return [(p, "PASS" if p is not None and p in kids else "FAIL") for p in parents]


def _digits(value, n):
    return value is None or re.fullmatch(f"[0-9]{{{n}}}", value.rstrip(" ")) is not None


def _text_key(value):
    return ("" if value is None else value).rstrip(" ").upper()


def expected_verdicts(folder) -> Counter:
    provisions = _ids(folder, "provision", "agreement_provision_id")
    owners = _ids(folder, "owner_master", "owner_id")
    assets = list(zip(_ids(folder, "asset", "asset_id"), _ids(folder, "asset", "area_id")))
    bill_to = _ids(folder, "provision_bill_to", "agreement_provision_id")
    addresses = _ids(folder, "owner_address", "owner_id")
    out: list[tuple[str, int | None, str]] = []

    def add(check_id, pairs):
        out.extend((check_id, rid, status) for rid, status in pairs)

    add("company_list_populated", [(None, "PASS")])
    codes = {_text_key(c) for _, c in COMPANY if c is not None}
    doi = pq.read_table(f"{folder}/tract_doi.parquet", columns=["agreement_tract_doi_id", "company_int", "owner_name"])
    add(
        "doi_company_name_known",
        [
            (i, "PASS" if name is not None and _text_key(name) in codes else "FAIL")
            for i, company, name in zip(*[doi.column(c).to_pylist() for c in doi.column_names])
            if company == 1
        ],
    )
    add("provision_has_bill_to", _has(provisions, bill_to))
    add("basin_list_populated", [(None, "PASS")])
    add("basin_has_formation", _has([b for (b,) in BASINS], [f[1] for f in FORMATIONS]))
    add("prospect_list_populated", [(None, "PASS")])
    add("area_hierarchy_basin_required", [(h, "FAIL" if b is None else "PASS") for h, b in HIERARCHY])
    add("area_has_team", _has([a[0] for a in AREAS], [t[1] for t in TEAMS]))
    add("area_hierarchy_required", [(a[0], "FAIL" if a[1] is None else "PASS") for a in AREAS])
    add("area_complete", [(a[0], "FAIL" if None in a[2:] else "PASS") for a in AREAS])
    add("area_has_tract", _has([a[0] for a in AREAS], [t[1] for t in AREA_TRACTS]))
    add("area_tract_complete", [(t[0], "FAIL" if None in (t[3], t[4], t[5], t[6]) else "PASS") for t in AREA_TRACTS])
    add("area_tract_number_digits", [(t[0], "PASS" if _digits(t[2], 4) else "FAIL") for t in AREA_TRACTS])
    area_ids = {a[0] for a in AREAS}
    add("asset_area_exists", [(a, "PASS" if area is not None and area in area_ids else "FAIL") for a, area in assets])
    by_name = [dict(zip(ASSET_TRACT_COLUMNS, r)) for r in ASSET_TRACTS]
    add(
        "asset_tract_complete",
        [
            (r["asset_tract_id"], "FAIL" if None in (r["state_abbr"], r["county"], r["asset_tract_legal"], r["allocation_factor"]) else "PASS")
            for r in by_name
        ],
    )
    groups: dict[tuple, list[int]] = {}
    for r in by_name:
        key = (-1 if r["asset_id"] is None else r["asset_id"],) + tuple(
            (0 if r[c] is None else r[c]) if c in ("twp", "rng") else _text_key(r[c])
            for c in ASSET_TRACT_COLUMNS[3:16]
        )
        groups.setdefault(key, []).append(r["asset_tract_id"])
    add("asset_tract_duplicates", [(min(ids), "FAIL" if len(ids) > 1 else "PASS") for ids in groups.values()])
    add("asset_tract_number_digits", [(r["asset_tract_id"], "PASS" if _digits(r["asset_tract_number"], 4) else "FAIL") for r in by_name])
    add("owner_has_address", _has(owners, addresses))
    return Counter(out)


def test_setup_checks_match_brute_force(spark, setup_folder):
    log = queries.land_qc_log(spark, str(setup_folder), setup=True)
    setup_ids = [*SETUP_CHECKS.ids, "doi_company_name_known"]
    got = Counter(
        (r["check_id"], r["record_id"], r["status"])
        for r in log.where(log.check_id.isin(setup_ids)).select("check_id", "record_id", "status").collect()
    )
    expected = expected_verdicts(setup_folder)
    assert got == expected, (expected - got, got - expected)


def test_duplicate_well_tracts_fold_case_blanks_and_nulls(spark, setup_folder):
    frame = SETUP_CHECKS["asset_tract_duplicates"].frame(queries.audit_tables(spark, str(setup_folder), setup=True))
    rows = {r["record_id"]: (r["rows"], r["status"]) for r in frame.collect()}
    assert rows[1] == (2, "FAIL")  # twp NULL and 0, case and trailing blanks fold together
    assert rows[4] == (2, "FAIL")  # NULL well, NULL state and text as ''
    assert rows[3] == (1, "PASS") and rows[6] == (1, "PASS")


def test_log_and_report_grow_with_present_setup_tables(spark, data_dir, setup_folder):
    full = queries.land_qc_report(spark, str(setup_folder), setup=True)
    assert full.count() == len(LAND_PACK) + len(SETUP_CHECKS)
    plain = queries.land_qc_report(spark, str(setup_folder))  # not asked for: the tables change nothing
    assert plain.count() == len(LAND_PACK)


def test_company_table_replaces_the_code_list():
    with_table = land_pack_for([*LAND_SCHEMAS, "company"])
    assert with_table["doi_company_name_known"].reads == ("tract_doi", "company")
    assert land_pack_for(LAND_SCHEMAS)["doi_company_name_known"] is LAND_PACK["doi_company_name_known"]
    assert len(with_table) == len(LAND_PACK) + 1


def test_setup_check_needs_all_its_tables():
    pack = land_pack_for([*LAND_SCHEMAS, "area", "area_team"])
    extra = set(pack.ids) - set(LAND_PACK.ids)
    assert extra == {"area_has_team", "area_hierarchy_required", "area_complete", "asset_area_exists"}


def test_empty_setup_list_fails(spark, setup_folder):
    tables = queries.audit_tables(spark, str(setup_folder), setup=True)
    emptied = dict(tables, company=tables["company"].limit(0))
    rows = SETUP_CHECKS["company_list_populated"].frame(emptied).collect()
    assert [(r["record_id"], r["status"]) for r in rows] == [(None, "FAIL")]


def test_present_setup_table_with_wrong_type_stops_the_read(spark, data_dir, tmp_path):
    for name in LAND_SCHEMAS:
        shutil.copy(data_dir / "sf0.001" / f"{name}.parquet", tmp_path / f"{name}.parquet")
    spark.createDataFrame([("x", 1)], "area_id string, area_team_id int").write.parquet(str(tmp_path / "area_team.parquet"))
    with pytest.raises(SchemaMismatch, match="area_team"):
        read_tables(spark, str(tmp_path), ["area_team"], SETUP_SCHEMAS)
    with pytest.raises(AnalysisException, match="parquet"):  # the other setup tables are asked for and absent
        queries.audit_tables(spark, str(tmp_path), setup=True)


def test_setup_verdicts_are_one_per_subject_and_agree_with_messages(spark, setup_folder):
    log = queries.land_qc_log(spark, str(setup_folder), setup=True)
    rows = log.where(log.check_id.isin(list(SETUP_CHECKS.ids))).collect()
    assert all((r["status"] == "PASS") == (r["message"] == "PASS") for r in rows)
    subjects = Counter((r["check_id"], r["record_id"]) for r in rows if r["record_id"] is not None)
    assert max(subjects.values()) == 1
