"""Distances between two loads, against comparing all values."""

from bisect import bisect_right
from decimal import Decimal

import pytest

from stagecheck.plans.drift import load_drift


def exact(a, b):
    a, b = sorted(v for v in a if v is not None), sorted(v for v in b if v is not None)
    if a and b:
        return max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in {*a, *b})


def test_distance_and_null_shares(spark):
    n = 30_000
    cases = {
        "same": ([i % 997 for i in range(n)], [i % 997 for i in range(n)]),
        "moved": ([i % 1000 for i in range(n)], [i % 1000 + 137 for i in range(n)]),
        "percents": ([Decimal(i % 90 + 1) / 100 for i in range(n)], [i % 90 + 1 for i in range(n)]),
        "few_values": ([100 if i % 3 else 50 for i in range(n)], [100 if i % 5 else None for i in range(n)]),
        "emptied": ([i for i in range(n)], [None] * n),
    }
    schema = "id long, " + ", ".join(f"{c} decimal(18,8)" for c in cases)

    def load(side):
        rows = zip(range(n), *([None if v is None else Decimal(v) for v in both[side]] for both in cases.values()))
        return spark.createDataFrame(list(rows), schema).repartition(7)

    got = {r.column_name: r for r in load_drift({"t": load(0)}, {"t": load(1)}).collect()}
    assert set(got) == set(cases)
    for name, (a, b) in cases.items():
        assert got[name].earlier_nulls == a.count(None) / n and got[name].later_nulls == b.count(None) / n
        assert got[name].distance == (None if name == "emptied" else pytest.approx(exact(a, b), abs=0.01))
    assert got["percents"].distance > 0.95 and got["same"].distance < 0.01


def test_loads_without_rows(spark):
    schema = "id long, share decimal(18,8), name string"
    empty, full = spark.createDataFrame([], schema), spark.createDataFrame([(1, Decimal(1), "a"), (1, None, None)], schema)
    got = load_drift({"none": empty, "new": empty}, {"none": empty, "new": full}).collect()
    assert {tuple(r) for r in got} == {("none", "share", None, None, None), ("new", "share", None, 0.5, None)}
