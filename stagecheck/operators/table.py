"""Table checks: verdicts that need another table, a group or the whole table.

Every function returns a DataFrame with ``record_id``, ``status`` and
``message`` (plus the extra columns a check documents), one row per subject.

Existence tests never join a child table as it is, which would repeat the
parent once per match: the other side is first reduced to one row per key
(distinct keys or a partial aggregate), so the join emits exactly one row per
subject and the shuffle carries only keys. Rows whose key is NULL cannot match;
they are scattered by a row hash instead of piling into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.functions.verdict import (
    CHECK,
    FAIL,
    PASS,
    Verdict,
    any_of,
    lookup_key,
    probe_key,
    verdict,
)

HIT = "_hit"


def _cols(names: Sequence[Column | str]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def mark_matches(
    df: DataFrame,
    keys: Sequence[Column],
    other_keys: Sequence[Column],
    other: DataFrame,
    row_hash: Column | None = None,
) -> DataFrame:
    """Left-join ``df`` to the distinct keys of ``other`` and add a boolean ``_hit``.

    One output row per input row, however many rows of ``other`` match. A row
    with a NULL key gets ``_hit = false`` and is scattered by ``row_hash``
    rather than sent to one partition (see ``probe_key``).
    """
    names = [f"_k{i}" for i in range(len(keys))]
    right = (
        other.select(*[k.alias(n) for k, n in zip(other_keys, names)])
        .where(~any_of(F.col(n).isNull() for n in names))
        .distinct()
        # The join key is built after the distinct, so the join shuffles both sides anew and Spark can split a hot key.
        .select(lookup_key([F.col(n) for n in names]).alias("_rk"), F.lit(True).alias(HIT))
    )
    hash_of = row_hash if row_hash is not None else F.struct(*[F.col(c) for c in df.columns])
    left = df.select("*", probe_key(list(keys), hash_of).alias("_lk"))
    joined = left.join(right, left["_lk"] == right["_rk"], "left")
    return joined.select(*[left[c] for c in df.columns], F.coalesce(right[HIT], F.lit(False)).alias(HIT))


def not_empty(df: DataFrame, on_empty: str = FAIL, message: str = "table is empty") -> DataFrame:
    """One row with a NULL record id: PASS when the table has a row, else ``on_empty``.

    ``limit(1)`` lets the scan stop at the first row; the global count always
    yields exactly one row, also on empty input.
    """
    if on_empty not in (FAIL, CHECK):
        raise ValueError("on_empty must be FAIL or CHECK")
    probe = df.limit(1).agg(F.count(F.lit(1)).alias("_n"))
    v = verdict((F.col("_n") == 0, on_empty, message))
    return probe.select(F.lit(None).cast("bigint").alias("record_id"), v.status.alias("status"), v.message.alias("message"))


def manual(anchor: DataFrame, message: str) -> DataFrame:
    """One constant CHECK row, so a step only a person can do is on the checklist.

    ``anchor`` is any table of the audit; none of its rows or values change the
    result, even when it is empty.
    """
    probe = anchor.limit(1).agg(F.count(F.lit(1)).alias("_n"))
    return probe.select(
        F.lit(None).cast("bigint").alias("record_id"),
        F.lit(CHECK).alias("status"),
        F.lit(message).alias("message"),
    )


def references(
    df: DataFrame,
    record_id: str,
    key: Column,
    parent: DataFrame,
    parent_key: Column,
    message: Column | str,
) -> DataFrame:
    """Foreign key: the key must exist in the parent. A NULL key FAILs."""
    marked = mark_matches(df, [key], [parent_key], parent, row_hash=F.col(record_id))
    v = verdict((~F.col(HIT), FAIL, message))
    return marked.select(F.col(record_id).cast("bigint").alias("record_id"), v.status.alias("status"), v.message.alias("message"))


def has_child(
    df: DataFrame,
    record_id: str,
    key: Column,
    child: DataFrame,
    child_key: Column,
    message: Column | str,
) -> DataFrame:
    """The parent needs at least one child row; several children still give one row."""
    marked = mark_matches(df, [key], [child_key], child, row_hash=F.col(record_id))
    v = verdict((~F.col(HIT), FAIL, message))
    return marked.select(F.col(record_id).cast("bigint").alias("record_id"), v.status.alias("status"), v.message.alias("message"))


def matches_lookup(
    df: DataFrame,
    record_id: str,
    keys: Sequence[Column],
    lookup: DataFrame,
    lookup_keys: Sequence[Column],
    message: Column | str,
) -> DataFrame:
    """A composite key must appear in a lookup table; several matches give one row.

    Callers pass normalized key expressions for both sides (for example with
    sentinels for NULL), so NULL-tolerant matching stays a plain hash join.
    """
    marked = mark_matches(df, keys, lookup_keys, lookup, row_hash=F.col(record_id))
    v = verdict((~F.col(HIT), FAIL, message))
    return marked.select(F.col(record_id).cast("bigint").alias("record_id"), v.status.alias("status"), v.message.alias("message"))


def has_child_roles(
    df: DataFrame,
    record_id: str,
    key: str,
    child: DataFrame,
    child_key: str,
    roles: Sequence[tuple[str, Column]],
) -> DataFrame:
    """The parent needs, for each role predicate, a child that satisfies it.

    One child may fill several roles. Children are reduced to one row of role
    flags per key with a partial aggregate before the join, so a parent with
    thousands of children costs one row in the shuffle. The message names the
    first missing role.
    """
    flags = child.groupBy(F.col(child_key).alias("_ck")).agg(
        *[F.bool_or(predicate).alias(f"_role{i}") for i, (_, predicate) in enumerate(roles)]
    )
    joined = df.select(*dict.fromkeys([record_id, key])).join(flags, F.col(key) == F.col("_ck"), "left")
    cases = [
        (~F.coalesce(F.col(f"_role{i}"), F.lit(False)), FAIL, f"no {label}")
        for i, (label, _) in enumerate(roles)
    ]
    v = verdict(*cases)
    return joined.select(F.col(record_id).cast("bigint").alias("record_id"), v.status.alias("status"), v.message.alias("message"))


def child_sum_equals(
    df: DataFrame,
    record_id: str,
    total: str,
    child: DataFrame,
    child_key: str,
    amount: str,
    sum_name: str = "child_total",
    label: str = "total",
) -> DataFrame:
    """The children's sum must equal the parent's total exactly.

    Parents without children give no row. NULL on either side passes: ``sum``
    skips NULL amounts and is NULL when all are. Amounts are summed as they
    stand, so two identical child rows both count.
    """
    sums = child.groupBy(F.col(child_key).alias("_ck")).agg(F.sum(F.col(amount)).alias(sum_name))
    joined = df.select(*dict.fromkeys([record_id, total])).join(sums, F.col(record_id) == F.col("_ck"), "inner")
    differs = F.col(total).isNotNull() & F.col(sum_name).isNotNull() & (F.col(total) != F.col(sum_name))
    message = F.concat(
        F.lit(f"{label} "), F.col(total).cast("string"), F.lit(f" differs from {sum_name.replace('_', ' ')} "),
        F.col(sum_name).cast("string"),
    )
    v = verdict((differs, FAIL, message))
    return joined.select(
        F.col(record_id).cast("bigint").alias("record_id"),
        F.col(sum_name),
        v.status.alias("status"),
        v.message.alias("message"),
    )


def no_duplicates(df: DataFrame, record_id: str, keys: Sequence[Column | str]) -> DataFrame:
    """One row per key group under its smallest id; FAIL when the group has several rows.

    Returns the group's key columns, ``record_id``, ``rows``, ``status`` and
    ``message``.

    Keys are grouped as given: NULL equals NULL, and callers map NULL to a
    sentinel first where it should equal one. A hot group costs one row per
    partition after the map-side partial aggregate.
    """
    key_cols = _cols(keys)
    groups = df.groupBy(*key_cols).agg(
        F.min(F.col(record_id)).cast("bigint").alias("_min_id"),
        F.count(F.lit(1)).alias("rows"),
    )
    v = verdict((F.col("rows") > 1, FAIL, F.concat(F.lit("loaded "), F.col("rows").cast("string"), F.lit(" times"))))
    key_names = [c for c in groups.columns if c not in ("_min_id", "rows")]
    return groups.select(
        *key_names, F.col("_min_id").alias("record_id"), "rows", v.status.alias("status"), v.message.alias("message")
    )


def apply_verdict(df: DataFrame, record_id: str, v: Verdict, where: Column | None = None) -> DataFrame:
    """Evaluate one row check on its own: ``record_id``, ``status``, ``message``."""
    if where is not None:
        df = df.where(where)
    return df.select(F.col(record_id).cast("bigint").alias("record_id"), v.status.alias("status"), v.message.alias("message"))


__all__ = [
    "PASS",
    "apply_verdict",
    "child_sum_equals",
    "has_child",
    "has_child_roles",
    "manual",
    "mark_matches",
    "matches_lookup",
    "no_duplicates",
    "not_empty",
    "references",
]
