"""Discovered keys against trying all sets of columns."""

from collections import Counter
from itertools import combinations

from stagecheck.plans.discovery import STAGING_TABLES
from stagecheck.plans.keys import digests, repeated_rows, smallest_keys, staging_key_discovery, table_keys
from stagecheck.sources.reader import read_table


def brute(rows, columns, percent=5):
    values = [tuple(r[c] for c in columns) for r in rows]
    for size in range(1, len(columns) + 1):
        keys = {}
        for chosen in combinations(range(len(columns)), size):
            counts = Counter(tuple(v[i] for i in chosen) for v in values)
            repeated = sum(n for n in counts.values() if n > 1)
            if values and repeated * 100 <= len(values) * percent:
                keys[frozenset(columns[i] for i in chosen)] = repeated
        if keys:
            return keys
    return {}


def test_staging_keys_equal_trying_all_sets(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = {tuple(r) for r in staging_key_discovery(spark, folder).collect()}
    expected = set()
    for name in STAGING_TABLES:
        df = read_table(spark, folder, name)
        kinds = df.dtypes if name in ("acctg_owner", "acctg_well") else df.dtypes[1:]
        columns = [c for c, kind in kinds if not kind.startswith("decimal")]
        expected |= {(name, ", ".join(sorted(key)), n) for key, n in brute(df.select(*columns).collect(), columns).items()}
    assert got == expected and got


def test_a_column_that_every_key_needs(spark):
    # a and b together are unique; c is a copy of b, d depends on a; 60 x 50 rows, and 2 % of them twice
    rows = [(i, j, str(j), i % 7, None) for i in range(60) for j in range(50)]
    rows += rows[:60]
    columns = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame(rows, "a int, b int, c string, d int, e string")
    keys = smallest_keys(df, columns)
    assert keys == {frozenset("ab"): 120, frozenset("ac"): 120} == brute(df.collect(), columns)


def test_tables_without_a_key(spark):
    twice = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, None, "x")], "id int, a string, b string")
    tables = {"twice": twice, "empty": twice.limit(0), "only_id": twice.select("id")}
    assert table_keys(tables).isEmpty()
    assert [tuple(r) for r in table_keys(tables, without_id=["only_id"]).collect()] == [("only_id", "id", 0)]


def test_rows_are_counted_by_narrow_digests(spark):
    """However wide its values are, only hashes of a row are grouped; NULL is neither empty text nor the text of another column."""
    df = spark.createDataFrame([("x" * 500, None), ("x" * 500, ""), (None, "x" * 500), (None, "x" * 500)], "a string, b string")
    sets = [frozenset("a"), frozenset("b"), frozenset("ab")]
    assert [kind for _, kind in digests(df, sets, 2).dtypes] == ["int", "bigint", "bigint"]
    assert repeated_rows(df, sets) == {sets[0]: 4, sets[1]: 2, sets[2]: 2}
