"""Patterns in failures against counting every combination."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

from stagecheck.plans import patterns
from stagecheck.plans.checks import RowCheck
from stagecheck.plans.land.attributes import BELONGS_TO, RECORDS, is_attribute, qc_failure_patterns
from stagecheck.plans.land.pack import LAND_PACK
from stagecheck.plans.land.queries import land_tables
from stagecheck.plans.patterns import failure_patterns
from stagecheck.plans.suite import audit_log


def brute(rows):
    """{(check, pattern): (failed, rows, lift)} from (check, status, items)."""
    whole, failures, count, failed = Counter(), Counter(), Counter(), Counter()
    for (check, status, items), times in Counter(rows).items():
        whole[check] += times
        failures[check] += times * (status == "FAIL")
        for size in (1, 2, 3):
            for pattern in combinations(items, size):
                count[check, pattern] += times
                failed[check, pattern] += times * (status == "FAIL")
    out = {}
    for (check, pattern), n in failed.items():
        if n and 10 * n >= failures[check]:
            lift = Fraction(n, count[check, pattern]) / Fraction(failures[check], whole[check])
            if lift >= Fraction(3, 2):
                out[check, "; ".join(pattern)] = (n, count[check, pattern], round(float(lift), 9))
    return out


def found(frame):
    return {(r.check_id, r.pattern): (r.failed, r.rows, round(r.lift, 9)) for r in frame.collect()}


def test_patterns_at_the_bounds(spark):
    """A lift of exactly 1.5 and a tenth of the failures count; a check without failures gives nothing."""
    rows = [("c", "FAIL", ("a=1", "b=1"))] + [("c", "FAIL", ("a=2", "b=2"))] * 9 + [("c", "PASS", ("a=2", "b=2"))] * 20
    rows += [("c", "PASS", ("a=1", "b=1"))] + [("clean", "PASS", ("a=1", "b=1"))] * 3
    frame = spark.createDataFrame([(c, s, list(i)) for c, s, i in rows], "check_id string, status string, items array<string>")
    got = {(r.check_id, "; ".join(r.pattern)): (r.failed, r.rows, round(r.lift, 9)) for r in failure_patterns(frame).collect()}
    assert got == brute(rows) and set(got) == {("c", "a=1"), ("c", "b=1"), ("c", "a=1; b=1")}


def test_patterns_of_the_land_checks(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    t = land_tables(spark, folder)
    kinds = {name: dict(df.dtypes) for name, df in t.items()}
    records = {name: {r[0]: r for r in df.collect()} for name, df in t.items()}

    def items(table, record):
        own = []
        for column, kind in kinds[table].items():
            if is_attribute(column, kind):
                value = record and record[column]
                own.append((f"{table}.{column}", f"{table}.{column} is null" if value is None else f"{table}.{column}={value.rstrip(' ').upper()}"))
        if table in BELONGS_TO:
            owner, key = BELONGS_TO[table]
            own += items(owner, record and records[owner].get(record[key]))
        return own

    tables = {c.check_id: c.table if isinstance(c, RowCheck) else RECORDS.get(c.check_id) for c in LAND_PACK}
    rows = []
    for r in audit_log(t, LAND_PACK).where("status != 'CHECK' AND record_id IS NOT NULL").collect():
        own = sorted(items(tables[r.check_id], records[tables[r.check_id]][r.record_id]))
        rows.append((r.check_id, r.status, tuple(text for _, text in own)))
    expected = brute(rows)
    assert len(expected) > 100 and found(qc_failure_patterns(spark, folder)) == expected


def test_rare_attributes_leave_the_search(spark, monkeypatch):
    """Rows that differ only in values too rare for any pattern are searched as one."""
    kept, store = {}, patterns.stored
    monkeypatch.setattr(patterns, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    rows = [("c", "FAIL" if i % 3 else "PASS", ["a=1", f"b={i}"]) for i in range(60)] + [("c", "PASS", ["a=2", "b=0"])] * 60
    got = patterns.failure_patterns(spark.createDataFrame(rows, "check_id string, status string, items array<string>"), size=1).collect()
    assert [(r.pattern, r.failed, r.rows) for r in got] == [(["a=1"], 40, 60)]
    assert kept["frequent-attributes"].count() == 2 < kept["equal-attributes"].count()
