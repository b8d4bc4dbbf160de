"""Find the columns that together identify a row, for tables whose keys nobody wrote down.

The search goes through sets of columns from small to large. A row that is
repeated under a set is repeated under each of its subsets too, so a column
without which even all others together aren't a key belongs to every key, and
the search starts from these. Distinct values are first estimated for many sets
in one pass, which rules out most; the rest are counted one by one.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stagecheck.plans.checks import Tables
from stagecheck.plans.discovery import STAGING_TABLES
from stagecheck.sources.reader import read_table
from stagecheck.sources.schemas import FEEDS

ColumnSet = frozenset[str]

ERROR = 0.01  # relative standard error of an estimate
MARGIN = 1 + 5 * ERROR  # an estimate is taken to be low by at most five of them
SETS_PER_PASS = 200
TABLES_AT_ONCE = 4


def digests(table: DataFrame, sets: Sequence[ColumnSet], hashes: int) -> DataFrame:
    """``set, h0, h1, ...`` for every row and set of columns: the set's number, and 64-bit hashes of the row's values in it.

    NULL equals NULL. Of a row only this is shuffled, however wide its values are.
    """
    used = sorted(set().union(*sets))
    # A column's hash depends on its name, so the hashes of a set's columns can be combined in any order.
    single = table.select(*[F.xxhash64(F.lit(h), F.lit(c), F.col(c).isNull(), F.col(c)).alias(f"c{i}_{h}") for i, c in enumerate(used) for h in range(hashes)])

    def combined(columns: ColumnSet, h: int) -> Column:
        return reduce(lambda a, b: a.bitwiseXOR(b), [F.col(f"c{used.index(c)}_{h}") for c in sorted(columns)]).alias(f"h{h}")

    return single.select(F.inline(F.array(*[F.struct(F.lit(i).alias("set"), *[combined(s, h) for h in range(hashes)]) for i, s in enumerate(sets)])))


def distinct_estimates(table: DataFrame, sets: Iterable[ColumnSet]) -> dict[ColumnSet, int]:
    """About how many different rows the table has in each set of columns; NULL equals NULL."""
    found: dict[ColumnSet, int] = {}
    for some in batched(sets, SETS_PER_PASS):
        counts = digests(table, some, 1).groupBy("set").agg(F.approx_count_distinct("h0", ERROR).alias("n"))
        found |= {some[r["set"]]: r["n"] for r in counts.collect()}
    return found


def repeated_rows(table: DataFrame, sets: Sequence[ColumnSet]) -> dict[ColumnSet, int]:
    """How many rows share their values in each set of columns with another row; NULL equals NULL.

    Values are taken as equal if 128 bits of hashes are, which no two different
    ones among billions can be expected to have in common.
    """
    found: dict[ColumnSet, int] = {}
    for some in batched(sets, SETS_PER_PASS):
        counts = digests(table, some, 2).groupBy("set", "h0", "h1").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        totals = {r["set"]: r["n"] for r in counts.groupBy("set").agg(F.sum("rows").alias("n")).collect()}
        found |= {columns: totals.get(i, 0) for i, columns in enumerate(some)}
    return found


def smallest_keys(table: DataFrame, columns: Sequence[str], most_repeated_percent: int = 5) -> dict[ColumnSet, int]:
    """All keys of the fewest columns, each with the number of rows repeated under it.

    A set is a key if at most ``most_repeated_percent`` of the rows are repeated
    under it. An empty table has none. Work grows with the sets that can't be ruled
    out: most when many columns of many values are all needed together.
    """
    rows = table.count()
    if not rows or not columns:
        return {}
    everything = frozenset(columns)
    # Without r of its rows being single, a table has at least all others, so a key has at least this many different values.
    enough = rows * (100 - most_repeated_percent) / 100 / MARGIN
    singles = [frozenset([c]) for c in columns]
    size = distinct_estimates(table, {everything, *singles, *(everything - s for s in singles if len(columns) > 1)})
    if size[everything] < enough:
        return {}
    needed = frozenset(c for c in columns if len(columns) > 1 and size[everything - {c}] < enough)
    others = sorted(everything - needed)
    if needed and needed not in size:
        size |= distinct_estimates(table, [needed])
    for more in range(0 if needed else 1, len(others) + 1):
        level = [needed | frozenset(extra) for extra in combinations(others, more)]
        unknown = []
        for columns_ in level:
            if columns_ in size:
                continue
            # No more different values than a smaller set has, times those of the column added to it.
            most = min(size[columns_ - {c}] * size[frozenset([c])] * MARGIN for c in columns_ - needed)
            if most < enough:
                size[columns_] = most
            else:
                unknown.append(columns_)
        size |= distinct_estimates(table, unknown)
        exact = repeated_rows(table, [s for s in level if size[s] >= enough])
        keys = {s: n for s, n in exact.items() if n * 100 <= rows * most_repeated_percent}
        if keys:
            return keys
    return {}


def table_keys(tables: Tables, without_id: Collection[str] = ()) -> DataFrame:
    """The smallest keys of each table beside its id: ``table_name, key_columns, repeated_rows``.

    A table's first column is its id and left out, except in tables ``without_id``.
    So are decimal columns, which measure a row and don't identify it.
    """

    def of(name: str) -> list[tuple[str, str, int]]:
        fields = tables[name].schema.fields[0 if name in without_id else 1 :]
        columns = [f.name for f in fields if not isinstance(f.dataType, DecimalType)]
        keys = smallest_keys(tables[name].select(*columns), columns)
        return [(name, ", ".join(sorted(key)), n) for key, n in keys.items()]

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        found = [row for rows in pool.map(of, tables) for row in rows]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(found, "table_name string, key_columns string, repeated_rows bigint")


def staging_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of all staging and setup tables; the accounting extracts have no id."""
    return table_keys({name: read_table(spark, folder, name) for name in STAGING_TABLES}, without_id=FEEDS)
