"""Audit a corrected load: judge again only what the changes can affect, and take the rest from the earlier log.

Changes are found by hashes. Each load's rows are hashed and the hashes added up
in ``BUCKETS`` buckets. Only rows in buckets that differ are compared one by one,
and a table without such a bucket is unchanged.

What a change affects depends on the check:

* a row check judges a row by itself, so only changed rows are judged again;
* a check over several rows or tables states its ``Locality``: rows fall into
  groups, and verdicts on a group depend on that group's rows alone. Only groups
  that hold a changed row are judged again;
* a check without one is judged again as a whole, if a table that it reads has
  changed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.plans.checks import LOG_COLUMNS, FrameCheck, Pack, RowCheck, Tables, log_rows
from stagecheck.plans.suite import fused_rows
from stagecheck.sources.storage import stored

BUCKETS = 4096
TABLES_AT_ONCE = 4

#: Groups that changed rows of a table belong to, where it takes another table to tell; gets the rows and both loads.
Reach = Callable[[DataFrame, Tables, Tables], DataFrame]


@dataclass(frozen=True)
class Locality:
    """How a check's rows fall into groups that are judged independently.

    ``keys`` gives the group of a table's rows. A log row belongs to the group of
    the record that it names: that of ``subject``, a table and its id column, or
    the one that ``record_id`` itself names if there is none. Rows without a
    ``record_id`` belong to the group named by ``record_key``. ``reached`` is for
    tables whose rows have no group of their own; they are never left out.
    """

    keys: Mapping[str, Callable[[], Column]]
    subject: tuple[str, str] | None = None
    reached: Mapping[str, Reach] = field(default_factory=dict)


def row_hash(table: DataFrame) -> Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in table.columns])


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame | None:
    """Rows that one load has more often than the other, new, old and changed ones alike; None if there are none.

    Rows count as equal if their 64-bit hashes are. Order doesn't matter.
    """
    after = after.select(*before.columns)
    sides = before.select(row_hash(before).alias("h"), F.lit(1).alias("n")).union(after.select(row_hash(after).alias("h"), F.lit(-1).alias("n")))
    hashes = sides.withColumn("bucket", F.pmod("h", F.lit(BUCKETS)))
    halves = [F.sum(F.col("n") * part).alias(name) for name, part in (("low", F.col("h").bitwiseAND(0xFFFFFFFF)), ("high", F.shiftright("h", 32)))]
    sums = hashes.groupBy("bucket").agg(F.sum("n").alias("n"), *halves)
    differing = [r["bucket"] for r in sums.where("n != 0 OR low != 0 OR high != 0").select("bucket").collect()]
    if not differing:
        return None
    inside = hashes if len(differing) > BUCKETS // 8 else hashes.where(F.col("bucket").isin(differing))
    changed = stored(inside.groupBy("h").agg(F.sum("n").alias("n")).where("n != 0").select("h"), "changed-hashes")
    rows = before.withColumn("_h", row_hash(before)).union(after.withColumn("_h", row_hash(after)))
    return stored(rows.join(changed, rows["_h"] == changed["h"], "left_semi").drop("_h"), "changed-rows")


def among(rows: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Rows whose key is (``left_semi``) or isn't (``left_anti``) among ``keys``; NULL is a key like others."""
    return rows.withColumn("_own", key).join(keys.toDF("_key"), F.col("_own").eqNullSafe(F.col("_key")), how).drop("_own")


def of_group(check: FrameCheck, locality: Locality, log: DataFrame, before: Tables) -> DataFrame:
    """The check's rows of the earlier log, with the group ``_group`` they belong to."""
    own = log.where(F.col("check_id") == check.check_id)
    if locality.subject is None:
        return own.withColumn("_group", F.col("record_id"))
    table, record = locality.subject
    groups = before[table].select(F.col(record).alias("_id"), locality.keys[table]().alias("_of"))
    named = own.join(groups, F.col("record_id") == F.col("_id"), "left")
    group = F.when(F.col("record_id").isNull(), F.col("record_key")).otherwise(F.col("_of")) if check.has_key else F.col("_of")
    return named.select(*own.columns, group.alias("_group"))


def judged_by_group(check: FrameCheck, locality: Locality, before: Tables, after: Tables, changes: Mapping[str, DataFrame], log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The check's rows taken from the earlier log, and those judged again."""
    touched = [
        locality.reached[name](rows, before, after) if name in locality.reached else rows.select(locality.keys[name]())
        for name, rows in changes.items() if name in check.reads
    ]
    groups = stored(reduce(lambda a, b: a.union(b), [t.toDF("key") for t in touched]).distinct(), "touched-groups")
    some = {name: among(after[name], locality.keys[name](), groups, "left_semi") if name in locality.keys else after[name] for name in check.reads}
    again = log_rows(replace(check, only_if_rows=None), some)
    if check.only_if_rows:
        again = again.where(after[check.only_if_rows].exists())
    return among(of_group(check, locality, log, before), F.col("_group"), groups, "left_anti").select(*LOG_COLUMNS), again


def reaudit(pack: Pack, before: Tables, after: Tables, log: DataFrame, localities: Mapping[str, Locality]) -> DataFrame:
    """The log of ``after``, from the ``log`` of ``before``: its columns, and ``carried`` for rows taken over.

    The rows are those of a full audit. ``log`` must be the same pack's. Each
    check's rows are read by themselves, so a log stored split by ``check_id`` is read once in all.
    """
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        compared = dict(zip(pack.reads, pool.map(lambda name: changed_rows(before[name], after[name]), pack.reads)))
    changes = {name: rows for name, rows in compared.items() if rows is not None}
    untouched = [c.check_id for c in pack if not set(c.reads) & set(changes)]
    carried, again = [log.where(F.col("check_id").isin(untouched)).select(*LOG_COLUMNS)], []
    rows_of: dict[tuple[str, str], list[RowCheck]] = {}
    for check in pack:
        if check.check_id in untouched:
            continue
        if isinstance(check, RowCheck):
            rows_of.setdefault((check.table, check.record_id), []).append(check)
            continue
        locality, switch = localities.get(check.check_id), check.only_if_rows
        if locality is None or switch in changes and before[switch].isEmpty() != after[switch].isEmpty():
            again.append(log_rows(check, after))
        else:
            kept, judged = judged_by_group(check, locality, before, after, changes, log)
            carried.append(kept)
            again.append(judged)
    for (table, record), checks in rows_of.items():
        ids = changes[table].select(record).distinct()
        again.append(fused_rows(among(after[table], F.col(record), ids, "left_semi"), checks))
        earlier = log.where(F.col("check_id").isin([c.check_id for c in checks])).select(*LOG_COLUMNS)
        carried.append(among(earlier, F.col("record_id"), ids, "left_anti"))
    parts = [p.withColumn("carried", F.lit(True)) for p in carried] + [p.withColumn("carried", F.lit(False)) for p in again]
    return reduce(lambda a, b: a.unionByName(b), parts)
