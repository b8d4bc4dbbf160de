"""The reviewer's checklist: the audit log condensed to one row per check.

The report is driven by the pack's check list, so a check that logged no rows
still has its row (PASS, counts 0). Only non-PASS log rows can change a
report row, so the log is filtered to those first; they are materialized once
(a reliable checkpoint when ``spark.checkpoint.dir`` is set) because the
counts, the example ids and the message digest each read them.

No group is ever collected whole. Examples and messages are de-duplicated
with a partial aggregate, ranked with ``row_number`` (which Spark limits per
partition before the shuffle), and only the top five per check are joined
into text. Every part has one row per check, and the check list is the
pack's, so the final joins are broadcasts of a size fixed by the pack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecheck.functions.verdict import CHECK, FAIL, PASS
from stagecheck.plans.checks import Pack

REPORT_COLUMNS = (
    "check_id",
    "area",
    "checklist",
    "failed_count",
    "check_count",
    "status",
    "example_ids",
    "comments",
)
SIGN_OFF_COLUMNS = ("reviewed", "reviewer", "analyst_notes")


def _materialize(df: DataFrame) -> DataFrame:
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def failed_counts(issues: DataFrame) -> DataFrame:
    """FAIL and CHECK rows per check."""
    return issues.groupBy("check_id").agg(
        F.count_if(F.col("status") == FAIL).alias("failed_count"),
        F.count_if(F.col("status") == CHECK).alias("check_count"),
    )


def example_ids(issues: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` smallest distinct failing record ids, then record keys, per check."""
    fails = issues.where(F.col("status") == FAIL)
    ids = (
        fails.where(F.col("record_id").isNotNull())
        .select("check_id", "record_id")
        .distinct()
        .withColumn("_rn", F.row_number().over(Window.partitionBy("check_id").orderBy("record_id")))
        .where(F.col("_rn") <= k)
        .select("check_id", F.lit(0).alias("_grp"), "_rn", F.col("record_id").cast("string").alias("_txt"))
    )
    keys = (
        fails.where(F.col("record_id").isNull() & F.col("record_key").isNotNull())
        .select("check_id", "record_key")
        .distinct()
        .withColumn("_rn", F.row_number().over(Window.partitionBy("check_id").orderBy("record_key")))
        .where(F.col("_rn") <= k)
        .select("check_id", F.lit(1).alias("_grp"), "_rn", F.col("record_key").alias("_txt"))
    )
    both = ids.unionByName(keys)
    ranked = both.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("check_id").orderBy("_grp", "_rn"))
    ).where(F.col("_pos") <= k)
    return ranked.groupBy("check_id").agg(
        F.expr("listagg(_txt, '; ') WITHIN GROUP (ORDER BY _pos)").alias("example_ids")
    )


def message_digest(issues: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` distinct messages per check, longest first (trailing blanks ignored)."""
    ranked = (
        issues.select("check_id", "message")
        .distinct()
        .withColumn(
            "_rn",
            F.row_number().over(
                Window.partitionBy("check_id").orderBy(F.length(F.rtrim("message")).desc(), F.col("message").asc())
            ),
        )
        .where(F.col("_rn") <= k)
    )
    return ranked.groupBy("check_id").agg(
        F.expr("listagg(message, '\\n') WITHIN GROUP (ORDER BY _rn)").alias("comments")
    )


def checklist_report(log: DataFrame, pack: Pack, k: int = 5, sign_off_columns: bool = False) -> DataFrame:
    """One row per check of the pack: counts, worst status, examples and digest."""
    spark = log.sparkSession
    issues = _materialize(
        log.where(F.col("status") != PASS).select("check_id", "record_id", "record_key", "status", "message")
    )
    checks = F.broadcast(pack.check_list(spark))
    counts = failed_counts(issues)
    examples = example_ids(issues, k)
    digest = message_digest(issues, k)
    joined = (
        checks.join(F.broadcast(counts), "check_id", "left")
        .join(F.broadcast(examples), "check_id", "left")
        .join(F.broadcast(digest), "check_id", "left")
    )
    failed = F.coalesce(F.col("failed_count"), F.lit(0).cast("bigint"))
    checked = F.coalesce(F.col("check_count"), F.lit(0).cast("bigint"))
    out = joined.select(
        "check_id",
        "area",
        "checklist",
        failed.alias("failed_count"),
        checked.alias("check_count"),
        F.when(failed > 0, F.lit(FAIL)).when(checked > 0, F.lit(CHECK)).otherwise(F.lit(PASS)).alias("status"),
        F.when(failed > 0, F.col("example_ids")).alias("example_ids"),
        F.coalesce(F.col("comments"), F.lit(PASS)).alias("comments"),
        "guidance",
    )
    columns = [*REPORT_COLUMNS]
    if sign_off_columns:
        out = out.select("*", *[F.lit(None).cast("string").alias(c) for c in SIGN_OFF_COLUMNS])
        columns += ["guidance", *SIGN_OFF_COLUMNS]
    return out.select(*columns).orderBy("area", "check_id")
