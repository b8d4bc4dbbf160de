"""Likely partners and nearest valid locations against comparing every pair."""

import random

import pytest
from stagecheck.operators.nearest import nearest_rows
from stagecheck.plans.land.queries import owner_reconciliation, tract_on_land_grid, well_reconciliation


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def norm(text):
    return text and text.rstrip(" ").upper()


def greedy(alone, spare):
    """{record: (number, name, distance)} from [(record, text)] and {(number, name, text)}."""
    first = lambda x: (x is not None, x or "")
    pairs = []
    for record, a in alone:
        for number, name, b in spare:
            if a is not None and b is not None and 5 * abs(len(a) - len(b)) <= max(len(a), len(b)):
                d = edits(a, b)
                if 5 * d <= max(len(a), len(b)):
                    pairs.append((d, record, first(number), first(name), (number, name)))
    taken, used = {}, set()
    for d, record, _, _, partner in sorted(pairs):
        if record not in taken and partner not in used:
            taken[record] = (*partner, d)
            used.add(partner)
    return {record: taken.get(record, (None, None, None)) for record, _ in alone}


def nearest(place, rows):
    differing = lambda row: [i for i, (a, b) in enumerate(zip(place, row[1:])) if a != b]
    return min(((len(differing(r)), r[0], differing(r)) for r in rows), default=(None, None, None))


def test_nearest_rows_however_far(spark):
    draw = random.Random(5)
    rows = [(i, *(draw.choice("xyz") for _ in range(5))) for i in range(12)]
    records = [(i, *(draw.choice("xyzw" if i % 3 else "pqr") for _ in range(5))) for i in range(80)]
    columns = "a string, b string, c string, d string, e string"
    own, lookup = spark.createDataFrame(records, f"id long, {columns}"), spark.createDataFrame(rows, f"row_id long, {columns}")
    got = {r.id: (r.differing, r.row_id, r.differing_fields) for r in nearest_rows(own, lookup, "row_id", list("abcde")).collect()}
    expected = {r[0]: nearest(r[1:], rows) for r in records}
    assert got == {k: (n, i, "; ".join("abcde"[x] for x in at)) for k, (n, i, at) in expected.items() if n}
    assert {n for n, *_ in got.values()} >= {1, 2, 5}
    assert {(r.differing, r.row_id, r.differing_fields) for r in nearest_rows(own, lookup.limit(0), "row_id", list("abcde")).collect()} == {(None, None, None)}
