"""Corrections against applying each remedy in Python, and a second run that finds nothing left to correct."""

import re

from pyspark.sql import functions as F

from stagecheck.plans.land.pack import LAND_PACK
from stagecheck.plans.land.repair import TABLES, repaired
from stagecheck.plans.land.setup import SETUP_CHECKS
from stagecheck.sources.reader import read_table

NUMBERS = {"agreement_tract": "agreement_tract_number", "area_tract": "area_tract_number", "asset_tract": "asset_tract_number"}


def brute(t, wrong_types):
    out = set()

    def fix(table, r, column, new):
        out.add((table, r[0], column, None if r[column] is None else str(r[column]), new))

    for table, column in NUMBERS.items():
        for r in t[table]:
            bare = re.sub("[ \n]", "", r[column] or "")
            if r[column] is not None and not re.fullmatch("[0-9]{4}", r[column].rstrip(" ")) and re.fullmatch("[0-9]{1,4}", bare):
                fix(table, r, column, bare.zfill(4))
    for r in t["asset"]:
        bare = re.sub("[ -]", "", r.api_number or "")
        if r.api_number is not None and not re.fullmatch("[0-9]{14}", r.api_number.rstrip(" ")) and re.fullmatch("[0-9]{14}", bare):
            fix("asset", r, "api_number", bare)
    for r in t["area_tract"]:
        if r.allocation_factor is None:
            fix("area_tract", r, "allocation_factor", "100")
    for r in t["tract_doi"]:
        if r.conveyed_decimal is None:
            fix("tract_doi", r, "conveyed_decimal", "1")
        if r[0] in wrong_types:
            kind = r.agreement_tract_doi_interest_type_code.rstrip(" ").upper()
            fix("tract_doi", r, "agreement_tract_doi_interest_type_code", {"ORRI": "COORRI", "NPRI": "CONPRI", "MIN": "COMIN"}[kind])

    def end(r, side):
        kind = r[f"{side}_type_code"]
        return kind and kind.rstrip(" ").upper(), r[f"{side}_id"], r[f"{side}_tract_id"] or 0

    first = {}
    for r in sorted(t["cross_reference"]):
        if r.parent_type_code is not None and r.child_type_code is not None:
            first.setdefault((end(r, "parent"), end(r, "child")), r[0])
    out.update(("cross_reference", i, None, None, None) for (a, b), i in first.items() if (b, a) not in first)
    return out


def test_corrections_and_second_run(spark, data_dir):
    given = {name: read_table(spark, str(data_dir / "sf0.001"), name) for name in TABLES}
    # one interest in five has a plain type, so that some fail their check
    plain = F.when(F.col("agreement_tract_doi_id") % 5 == 0, F.element_at(F.array(F.lit("orri "), F.lit("NPRI"), F.lit("MIN")), (F.col("agreement_tract_id") % 3 + 1).cast("int")))
    doi = given["tract_doi"].withColumn("agreement_tract_doi_interest_type_code", F.coalesce(plain, "agreement_tract_doi_interest_type_code"))
    given["tract_doi"] = doi.withColumn("note", F.lit("stays"))
    wrong = {r.record_id for r in LAND_PACK["doi_company_interest_type"].frame(given).where("status = 'FAIL'").collect()}
    after, changes = repaired(given)
    found = [tuple(r) for r in changes.collect()]
    assert len(found) == len(set(found)) and set(found) == brute({name: df.collect() for name, df in given.items()}, wrong)
    assert {(t, c) for t, _, c, *_ in found} >= {("tract_doi", "agreement_tract_doi_interest_type_code"), ("cross_reference", None), ("agreement_tract", "agreement_tract_number")}
    for name, df in given.items():
        assert after[name].dtypes == df.dtypes
        kept = set(df.columns) - {c for t, _, c, *_ in found if t == name}
        if name != "cross_reference":
            assert after[name].select(*kept).exceptAll(df.select(*kept)).isEmpty() and after[name].count() == df.count()
    links = after["cross_reference"]
    assert links.select("cross_reference_id").distinct().count() == links.count()
    assert repaired(after)[1].isEmpty()
    assert LAND_PACK["doi_conveyed_decimal_required"].frame(after).where("status = 'FAIL'").isEmpty()
    assert SETUP_CHECKS["area_tract_complete"].frame(after).where("status = 'FAIL' AND message LIKE '%allocation%'").isEmpty()
