"""Working an audit: open items, progress, sign-off and comparing reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from stagecheck.functions.verdict import CHECK, FAIL
from stagecheck.plans.checks import LOG_COLUMNS

OPEN = (FAIL, CHECK)
LOG_KEY = ("check_id", "record_id", "record_key")


def open_items(log: DataFrame) -> DataFrame:
    """Every FAIL and CHECK verdict; the data is ready when this is empty."""
    return log.where(F.col("status").isin(*OPEN)).select(*LOG_COLUMNS)


def area_summary(log: DataFrame) -> DataFrame:
    """Verdicts per area and status: log rows, distinct records and distinct checks.

    One pass over the log: Spark expands each row once per distinct
    aggregate and combines partially before the shuffle.
    """
    return log.groupBy("area", "status").agg(
        F.count(F.lit(1)).alias("rows_logged"),
        F.countDistinct("record_id").alias("records"),
        F.countDistinct("check_id").alias("checks"),
    )


def rerun_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Open verdicts of two runs, each marked ``fixed``, ``new`` or ``open``.

    A verdict is identified by check, record id and record key (NULL equal to
    NULL). ``fixed``: open before, not open after (it passes or its record is
    gone). ``new``: open only after. ``open``: open in both runs.
    """
    b = open_items(before).select(
        *[F.col(c).alias(f"b_{c}") for c in LOG_KEY],
        F.col("area").alias("b_area"),
        F.col("status").alias("status_before"),
        F.col("message").alias("message_before"),
    )
    a = open_items(after).select(
        *[F.col(c).alias(f"a_{c}") for c in LOG_KEY],
        F.col("area").alias("a_area"),
        F.col("status").alias("status_after"),
        F.col("message").alias("message_after"),
    )
    condition = [b[f"b_{c}"].eqNullSafe(a[f"a_{c}"]) for c in LOG_KEY]
    joined = b.join(a, condition, "full_outer")
    in_before = F.col("status_before").isNotNull()
    in_after = F.col("status_after").isNotNull()
    return joined.select(
        *[F.when(in_before, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(c) for c in LOG_KEY],
        F.coalesce("a_area", "b_area").alias("area"),
        "status_before",
        "status_after",
        F.when(in_before & in_after, F.lit("open")).when(in_before, F.lit("fixed")).otherwise(F.lit("new")).alias("change"),
        F.coalesce("message_after", "message_before").alias("message"),
    )


SIGN_OFF_SCHEMA = StructType(
    [
        StructField("check_id", StringType(), False),
        StructField("reviewed", StringType(), True),
        StructField("reviewer", StringType(), True),
        StructField("reviewed_at", TimestampNTZType(), True),
        StructField("analyst_notes", StringType(), True),
        StructField("signed_status", StringType(), True),
    ]
)


def latest_sign_offs(sign_offs: DataFrame) -> DataFrame:
    """The most recent sign-off entry of each check (one row per check); of equally recent ones the first by reviewer and content."""
    w = Window.partitionBy("check_id").orderBy(F.col("reviewed_at").desc_nulls_last(), "reviewer", "reviewed", "analyst_notes", "signed_status")
    return sign_offs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sign_off(report: DataFrame, sign_offs: DataFrame) -> DataFrame:
    """The report with each check's latest sign-off carried in.

    Sign-offs are kept by check, apart from any run, so they survive reruns.
    ``sign_off_current`` is false when the check's status changed since the
    reviewer signed it, so a rerun that turns a signed-off check red shows.
    """
    latest = latest_sign_offs(sign_offs)
    report = report.drop(*[c for c in ("reviewed", "reviewer", "analyst_notes") if c in report.columns])
    joined = report.join(latest, "check_id", "left")
    return joined.select(
        *report.columns,
        "reviewed",
        "reviewer",
        "reviewed_at",
        "analyst_notes",
        F.when(F.col("signed_status").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("signed_status") == F.col("status"))
        .alias("sign_off_current"),
    ).orderBy("area", "check_id")
