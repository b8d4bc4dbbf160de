"""What the failing rows of each check have in common.

A row's attributes are counted in combinations, level by level: a combination is
only extended if enough of the check's failures have it, since no extension can
have more. Rows with equal attributes are added up first, so the search works on
few rows however many were judged. Attributes that too few of the failures have
are in no pattern, so they are dropped and the rows added up again before the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecheck.functions.verdict import FAIL
from stagecheck.sources.storage import stored

KEY = ["check_id", "pattern"]


def failure_patterns(rows: DataFrame, size: int = 3, least_percent: int = 10, least_lift: float = 1.5) -> DataFrame:
    """``check_id, pattern, failed, rows, lift`` from ``check_id, status, items``.

    ``items`` are a row's attributes as text, in one order for all rows. A pattern
    is an array of up to ``size`` of them. It is listed if at least
    ``least_percent`` of the check's failures have it, and if its rows fail at
    least ``least_lift`` times as often as all of the check's rows; ``lift`` is
    that ratio. Both bounds are compared exactly, the second to hundredths.
    """
    failed = F.count_if(F.col("status") == FAIL)
    alike = stored(rows.groupBy("check_id", "items").agg(failed.alias("failed"), F.count(F.lit(1)).alias("rows")), "equal-attributes")
    whole = alike.groupBy("check_id").agg(F.sum("failed").alias("all_failed"), F.sum("rows").alias("all_rows")).where("all_failed > 0")
    whole = stored(whole, "check-totals")  # one row per check
    enough = F.col("failed") * 100 >= F.col("all_failed") * least_percent
    single = alike.where("failed > 0").select("check_id", F.explode(F.array_distinct("items")).alias("item"), "failed").groupBy("check_id", "item").agg(F.sum("failed").alias("failed"))
    # One row per check; a row has one value of each attribute, so few values are this frequent.
    frequent = single.join(F.broadcast(whole), "check_id").where(enough).groupBy("check_id").agg(F.collect_set("item").alias("frequent"))
    kept = alike.join(F.broadcast(frequent), "check_id").withColumn("items", F.array_intersect("items", "frequent"))
    having = stored(kept.groupBy("check_id", "items").agg(F.sum("failed").alias("failed"), F.sum("rows").alias("rows")), "frequent-attributes")
    having = having.withColumn("pattern", F.array().cast("array<string>"))
    found = None
    for _ in range(size):
        last = F.coalesce(F.array_position("items", F.get("pattern", F.size("pattern") - 1)), F.lit(0)).cast("int")
        longer = having.withColumn("_next", F.explode(F.slice("items", last + 1, F.size("items")))).withColumn("pattern", F.concat("pattern", F.array("_next"))).drop("_next")
        counts = longer.groupBy(*KEY).agg(F.sum("failed").alias("failed"), F.sum("rows").alias("rows"))
        level = stored(counts.join(F.broadcast(whole), "check_id").where(enough), "failure-patterns")
        found = level if found is None else found.union(level)
        having = stored(longer.join(level.select(*KEY), KEY, "left_semi"), "attributes-to-extend")
    big = lambda c: F.col(c).cast("decimal(19,0)")
    often = big("failed") * big("all_rows") * 100 >= big("rows") * big("all_failed") * round(100 * least_lift)
    lift = (F.col("failed") / F.col("rows")) / (F.col("all_failed") / F.col("all_rows"))
    return found.where(often).select(*KEY, "failed", "rows", lift.alias("lift"))
