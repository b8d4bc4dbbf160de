"""The go-live split against following every row's needs in Python."""

from collections import defaultdict
from datetime import datetime

import pytest

from stagecheck.plans.land.golive import AREAS, go_live_split, write_split
from stagecheck.plans.land.pack import LAND_PACK
from stagecheck.plans.land.params import ASSET_INTEREST_VALUES
from stagecheck.plans.suite import run_audit
from stagecheck.sources.reader import read_table, read_tables


def code(value):
    return None if value is None else value.rstrip(" ").upper()


def brute(rows, log):
    fails = defaultdict(set)
    lines = defaultdict(list)
    for r in rows["asset_interest"]:
        lines[tuple(r[c] for c in ("asset_id", *ASSET_INTEREST_VALUES))].append(r.asset_interest_id)
    for r in log:
        if r.status == "FAIL" and r.record_id is not None and r.check_id != "asset_interest_duplicates":
            fails[r.area, r.record_id].add(r.check_id)
    for ids in lines.values():
        for other in sorted(ids)[1:]:
            fails["AssetInterest", other].add("asset_interest_duplicates")
    loads, owners, out = defaultdict(set), set(), {}

    def met(table, r):
        if table == "agreement_tract" or table == "provision":
            return r.agreement_id in loads["agreement"]
        if table == "tract_doi":
            return r.agreement_tract_id in loads["agreement_tract"]
        if table == "payee":
            return r.agreement_provision_id in loads["provision"] and code(r.owner_number) in owners
        if table == "asset_interest":
            return r.asset_id in loads["asset"]
        if table == "cross_reference":
            ends = {"AGR": "agreement", "CON": "agreement", "AST": "asset"}
            return all(
                r[f"{end}_id"] in loads[ends.get(code(r[f"{end}_type_code"]), "no such table")]
                and (not r[f"{end}_tract_id"] or r[f"{end}_tract_id"] in loads["agreement_tract"])
                for end in ("parent", "child")
            )
        return True

    for table, area in AREAS.items():
        for r in rows[table]:
            failed = len(fails[area, r[0]])
            ok = not failed and met(table, r)
            out[table, r[0]] = failed, "load" if ok else "hold"
            if ok:
                loads[table].add(r[0])
                if table == "owner_master" and r.owner_number is not None:
                    owners.add(code(r.owner_number))
    return out


@pytest.mark.parametrize("lenient", [False, True])
def test_split_equals_following_the_needs(spark, data_dir, tmp_path, lenient):
    folder = str(data_dir / "sf0.001")
    tables = {name: read_table(spark, folder, name) for name in AREAS}
    log = run_audit(read_tables(spark, folder), LAND_PACK, datetime(2026, 12, 1)).log.cache()
    if lenient:  # few rows load under all checks; under some of them, needs decide more often
        log = log.where("check_id IN ('agreement_term_complete', 'tract_area_required', 'owner_number_required', 'asset_complete', 'asset_interest_duplicates')")
    decisions = go_live_split(tables, log)
    got = {(name, r.record_id): (r.failed_checks, r.decision) for name, df in decisions.items() for r in df.collect()}
    assert got == brute({name: df.collect() for name, df in tables.items()}, log.collect())
    if lenient:
        assert all({d for (name, _), (_, d) in got.items() if name == table} == {"load", "hold"} for table in AREAS)
        out = str(tmp_path)
        write_split(tables, decisions, out)
        for name, df in tables.items():
            loaded, held = (spark.read.parquet(f"{out}/{part}/{name}.parquet") for part in ("load", "quarantine"))
            assert loaded.columns == df.columns and held.columns == [*df.columns, "hold_reasons"]
            assert held.where("size(hold_reasons) = 0").isEmpty()
            both = loaded.union(held.drop("hold_reasons"))
            assert both.exceptAll(df).isEmpty() and df.exceptAll(both).isEmpty()
