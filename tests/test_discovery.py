"""Discovered references against comparing every pair of columns."""

from collections import Counter

from stagecheck.plans.discovery import STAGING_TABLES, column_values, staging_reference_discovery
from stagecheck.sources.reader import read_table


def brute(tables, without_id):
    columns, first = {}, set()
    for name, df in tables.items():
        rows = df.collect()
        if name not in without_id:
            first.add((name, df.columns[0]))
        for column, kind in df.dtypes:
            if kind in ("bigint", "string"):
                own = (r[column] for r in rows if r[column] is not None)
                columns[name, column] = kind, Counter(v.rstrip(" ").upper() if kind == "string" else v for v in own)
    out = set()
    for a, (kind, own) in columns.items():
        targets = []
        for b, (other, there) in columns.items():
            if a == b or kind != other or a in first or not own or not there or max(there.values()) > 1:
                continue
            missing = [v for v in own if v not in there]
            if 10 * (len(own) - len(missing)) >= 9 * len(own):
                targets.append((a[1] != b[1], len(missing), len(there), *b, sum(own[v] for v in missing)))
        out.update((*a, *t[3:5], len(own), t[1], t[5], k) for k, t in enumerate(sorted(targets), 1))
    return out


def test_references_equal_comparing_all_columns(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = [tuple(r) for r in staging_reference_discovery(spark, folder).collect()]
    expected = brute({name: read_table(spark, folder, name) for name in STAGING_TABLES}, ("acctg_owner", "acctg_well"))
    assert len(got) == len(set(got)) and set(got) == expected
    known = {r[:4]: r[-1] for r in got}
    assert known["agreement_tract", "agreement_id", "agreement", "agreement_id"] == 1
    assert known["payee", "owner_number", "owner_master", "owner_number"] == 1


def test_values_carry_the_number_of_their_column(spark):
    df = spark.createDataFrame([(1, "a "), (1, "A"), (2, None)], "id long, code string")
    got = column_values(df, {"id": 4, "code": 7})
    assert dict(got.dtypes)["at"] == "int"
    assert {tuple(r) for r in got.collect()} == {(4, False, "1", 2), (4, False, "2", 1), (7, True, "A", 2)}
