"""Find the row of a lookup table that agrees with a record in the most fields.

The lookup is indexed under its fields with some left out: records that differ
from a row in those alone meet it there. Each key keeps only the smallest row id,
so a key that many rows have is one row of the index. All choices of one field
are tried first, then all of two, and so on, each time only for the records that
have found nothing yet; few records get past two.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.sources.storage import stored


def partial_keys(fields: Sequence[str], leave_out: int) -> Column:
    """An array of keys, one for each way to leave out so many fields: 96 bits of hash and the number of the choice."""
    keys = []
    for k, gone in enumerate(combinations(fields, leave_out)):
        kept = [F.col(f) for f in fields if f not in gone] or [F.lit(0)]
        keys.append(F.struct(F.lit(k).alias("choice"), F.xxhash64(*kept).alias("h"), F.hash(*kept).alias("g")))
    return F.array(*keys)


def nearest_rows(records: DataFrame, lookup: DataFrame, lookup_id: str, fields: Sequence[str]) -> DataFrame:
    """Records that equal no row of ``lookup`` in all ``fields``, with the row that differs in the fewest.

    Adds ``lookup_id`` (the smallest among equals), ``differing``, the number of
    fields that differ, and ``differing_fields``, their names in the order given,
    joined by ``'; '``. All three are NULL if ``lookup`` is empty. Fields must hold
    no NULL: replace it by what it should equal.
    """
    fields = list(fields)
    location = F.struct(*fields)
    own = records.withColumn("_place", location)
    rows = lookup.groupBy(*fields).agg(F.min(lookup_id).alias("_id"))
    # Under another name the places are dealt out anew for the join, so Spark can split one that many records have.
    there = rows.select(location.alias("_place"))
    off = own.join(there, "_place", "left_anti")
    left = stored(off.select("_place").distinct().select("_place.*"), "places-to-find")
    rows, found = stored(rows, "lookup-places"), None
    for k in range(1, len(fields) + 1):
        if rows.isEmpty() or left.isEmpty():
            break
        index = rows.select("_id", F.explode(partial_keys(fields, k)).alias("key")).groupBy("key").agg(F.min("_id").alias("_id"))
        wanted = left.select(location.alias("_place"), F.explode(partial_keys(fields, k)).alias("key"))
        now = stored(wanted.join(index, "key").groupBy("_place").agg(F.min("_id").alias("_id")), "nearest-places")
        found = now if found is None else found.union(now)
        left = stored(left.join(now.select("_place.*"), fields, "left_anti"), "places-to-find")
    if found is None:
        none = {lookup_id: F.lit(None).cast(lookup.schema[lookup_id].dataType), "differing": F.lit(None).cast("int"), "differing_fields": F.lit(None).cast("string")}
        return off.drop("_place").withColumns(none)
    named = found.join(rows.select("_id", location.alias("_row")), "_id")
    differing = F.array_compact(F.array(*[F.when(F.col(f"_place.{f}") != F.col(f"_row.{f}"), F.lit(f)) for f in fields]))
    nearest = named.select("_place", F.col("_id").alias(lookup_id), F.size(differing).alias("differing"), F.array_join(differing, "; ").alias("differing_fields"))
    return off.join(nearest, "_place", "left").drop("_place")
