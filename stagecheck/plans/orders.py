"""The audit's operators applied to an order-entry migration (orders and lines).

Each function takes a session and a folder holding ``orders.parquet`` and
``lineitem.parquet`` and answers one load question with a generic operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecheck.operators.table import has_child, no_duplicates
from stagecheck.sources.reader import read_table


def orders_missing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders loaded without any line item: one verdict per order."""
    orders = read_table(spark, folder, "orders").select("o_orderkey")
    lines = read_table(spark, folder, "lineitem").select("l_orderkey")
    return has_child(
        orders, "o_orderkey", F.col("o_orderkey"), lines, F.col("l_orderkey"), "order has no line items"
    )


def lineitem_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line numbers loaded more than once within an order."""
    lines = read_table(spark, folder, "lineitem").select("l_orderkey", "l_linenumber")
    groups = no_duplicates(lines, "l_orderkey", ["l_orderkey", "l_linenumber"])
    return groups.select(
        F.col("record_id"), F.col("l_linenumber").alias("line"), F.col("rows"), F.col("status")
    )


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB) of one of the order audits, from ``sql/`` beside this module."""
    from pathlib import Path

    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text()
