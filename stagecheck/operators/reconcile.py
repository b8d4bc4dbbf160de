"""Two-way reconciliation of a table against an extract of another system.

The extract (the feed) is first reduced to one summary row per normalized key:
for every compared value its minimum and maximum over the feed rows with that
key. A target record agrees with all of its paired feed rows exactly when, for
each value, minimum and maximum both equal the record's value. The summary is
therefore enough to judge each target record with one left join (and to find
the feed-only keys with one anti join), and:

* exact repeats and late rows change nothing (min and max are idempotent and
  order-free), so a feed can be summarized in pieces, per file or per
  micro-batch, and the pieces merged later with ``merge_summaries``;
* the shuffle carries one row per distinct feed key, however often it repeats.

NULL target keys never pair; their join key carries a row hash so they do not
gather in one partition. Feed rows with a NULL key form one summary row, which
comes out as a single feed-side failure with neither id nor key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.functions.verdict import FAIL, any_of, lookup_key, probe_key, verdict

KEY = "_key"
ROWS = "_rows"


def summarize_feed(
    feed: DataFrame,
    key: Column,
    values: Sequence[tuple[str, Column]],
    nulls: str = "zero",
) -> DataFrame:
    """Reduce feed rows to one row per key with ``min_<v>``/``max_<v>`` per value.

    ``nulls="zero"`` counts a NULL value as 0; ``nulls="ignore"`` skips it.
    """
    if nulls not in ("zero", "ignore"):
        raise ValueError("nulls must be 'zero' or 'ignore'")
    cols = [key.alias(KEY)]
    for name, expr in values:
        cols.append((F.coalesce(expr, F.lit(0)) if nulls == "zero" else expr).alias(name))
    rows = feed.select(*cols)
    aggs = []
    for name, _ in values:
        aggs += [F.min(name).alias(f"min_{name}"), F.max(name).alias(f"max_{name}")]
    return rows.groupBy(KEY).agg(*aggs, F.count(F.lit(1)).alias(ROWS))


def merge_summaries(parts: DataFrame, value_names: Sequence[str]) -> DataFrame:
    """Combine summaries of feed pieces into the summary of the whole feed."""
    aggs = []
    for name in value_names:
        aggs += [F.min(f"min_{name}").alias(f"min_{name}"), F.max(f"max_{name}").alias(f"max_{name}")]
    return parts.groupBy(KEY).agg(*aggs, F.sum(ROWS).alias(ROWS))


def reconcile_summary(
    target: DataFrame,
    record_id: str,
    key: Column,
    values: Sequence[tuple[str, Column]],
    summary: DataFrame,
    *,
    nulls: str = "zero",
    missing_in_feed: str = "missing from the feed",
    missing_in_target: Column | str = "in the feed only",
    feed_without_key: str = "feed rows without a key",
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Judge every target record and every feed-only key against a feed summary.

    Output ``record_id, record_key, status, message``: one row per target
    record (``record_key`` NULL) and one FAIL row per feed key with no target
    record (``record_id`` NULL, ``record_key`` the key; both NULL for the
    feed rows that have no key).

    With ``nulls="zero"`` a value pair differs unless every paired feed value
    equals the target value, NULL as 0 on both sides. With ``nulls="ignore"``
    a NULL on either side never differs. The message names the missing side
    or each unequal pair by its label.

    Target records left-join the summary (one row per key, so each record gets
    exactly one row), and feed-only keys are an anti join of the summary
    against the distinct target keys. Neither is a full outer join, so a key
    shared by many target records stays splittable by adaptive skew handling.
    """
    names = [name for name, _ in values]
    labels = list(labels or names)
    cols = [F.col(record_id).cast("bigint").alias("record_id"), key.alias("_tkey")]
    for name, expr in values:
        cols.append((F.coalesce(expr, F.lit(0)) if nulls == "zero" else expr).alias(f"t_{name}"))
    tgt = target.select(*cols)
    tgt = tgt.withColumn("_tk", probe_key([F.col("_tkey")], F.col("record_id")))
    feed = summary.withColumn("_fk", lookup_key([F.col(KEY)]))
    paired = tgt.join(feed, tgt["_tk"] == feed["_fk"], "left")

    unequal = []
    for name, label in zip(names, labels):
        t, lo, hi = F.col(f"t_{name}"), F.col(f"min_{name}"), F.col(f"max_{name}")
        if nulls == "zero":
            differs = ~(lo.eqNullSafe(t) & hi.eqNullSafe(t))
        else:
            differs = t.isNotNull() & lo.isNotNull() & ((lo != t) | (hi != t))
        unequal.append((differs, label, t, lo, hi))
    if nulls == "zero":
        detail = F.concat(
            F.lit("unequal: "),
            F.concat_ws("; ", *[F.when(d, F.lit(label)) for d, label, *_ in unequal]),
        )
    else:
        detail = F.concat_ws(
            "; ",
            *[
                F.when(
                    d,
                    F.concat(
                        F.lit(f"{label} "), t, F.lit(" differs from feed "), F.when(lo != t, lo).otherwise(hi)
                    ),
                )
                for d, label, t, lo, hi in unequal
            ],
        )
    judged = verdict(
        (F.col(ROWS).isNull(), FAIL, missing_in_feed),
        (any_of(d for d, *_ in unequal), FAIL, detail),
    )
    records = paired.select(
        F.col("record_id"),
        F.lit(None).cast("string").alias("record_key"),
        judged.status.alias("status"),
        judged.message.alias("message"),
    )

    target_keys = target.select(key.alias("_tk")).where(F.col("_tk").isNotNull()).distinct()
    feed_only = summary.join(target_keys, summary[KEY] == target_keys["_tk"], "left_anti")
    missing_target = missing_in_target if isinstance(missing_in_target, Column) else F.lit(missing_in_target)
    orphans = feed_only.select(
        F.lit(None).cast("bigint").alias("record_id"),
        F.col(KEY).cast("string").alias("record_key"),
        F.lit(FAIL).alias("status"),
        F.when(F.col(KEY).isNull(), F.lit(feed_without_key)).otherwise(missing_target).alias("message"),
    )
    return records.unionByName(orphans)


def diff_tables(
    source: DataFrame,
    target: DataFrame,
    on: str,
    compare: Sequence[str],
    source_name: str = "source",
    target_name: str = "target",
) -> DataFrame:
    """Two-way diff of two copies of a keyed table.

    One row per key present on either side: ``side`` names the only side that
    has it (NULL when both do); status FAILs for a one-sided key or when any
    compared column differs, NULL equal to NULL. Keys are expected to be
    unique on each side.
    """
    s = source.select(F.col(on).alias("_key"), *[F.col(c).alias(f"s_{c}") for c in compare], F.lit(True).alias("_s"))
    t = target.select(F.col(on).alias("_tk"), *[F.col(c).alias(f"t_{c}") for c in compare], F.lit(True).alias("_t"))
    joined = s.join(t, s["_key"] == t["_tk"], "full_outer")
    source_only = F.col("_t").isNull()
    target_only = F.col("_s").isNull()
    differs = [(~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")), c) for c in compare]
    v = verdict(
        (source_only, FAIL, f"only in {source_name}"),
        (target_only, FAIL, f"only in {target_name}"),
        (
            any_of(d for d, _ in differs),
            FAIL,
            F.concat(F.lit("unequal: "), F.concat_ws("; ", *[F.when(d, F.lit(c)) for d, c in differs])),
        ),
    )
    return joined.select(
        F.coalesce(F.col("_key"), F.col("_tk")).alias(on),
        F.when(source_only, F.lit(source_name)).when(target_only, F.lit(target_name)).alias("side"),
        v.status.alias("status"),
        v.message.alias("message"),
    )
