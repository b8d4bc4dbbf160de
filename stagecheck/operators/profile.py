"""Column profile of staging tables: the data hygienist's first look.

Each table is read once: one aggregation grouped by column computes the
table's row count, every column's exact NULL count and a HyperLogLog sketch of
its distinct non-NULL values. The sketches have a fixed size and are combined
in two steps, first those of some tasks and then the rest, so no task merges
the sketches of all others however many read the table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ("table_name", "column_name", "rows", "nulls", "distinct_estimate")

# Relative standard deviation asked of the sketch: 1% keeps the error of an
# estimate within 5% with a wide margin, at about 16k registers per column.
DEFAULT_RSD = 0.01
GROUPS = 256  # of tasks, whose sketches of a column are merged first


def column_sketches(df: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per column position ``_col`` of ``df``: rows, exact nulls and a distinct estimate.

    Each row is unpivoted into one ``(column, value hash)`` entry per column
    and aggregated by column and group of tasks, so every group carries a single sketch (a global
    aggregate with one sketch per column would make one very wide buffer).
    The 64-bit hash of a value stands for the value: equal values, text
    compared exactly and decimals by value within their column type, hash
    alike, and a NULL value has no hash. An empty table gives no rows.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("_col"),
                F.col("_group"),
                F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("_h"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    registers = max(4, min(21, ceil(2 * log2(1.04 / rsd))))  # as a power of two
    some = df.withColumn("_group", F.spark_partition_id() % GROUPS).select(F.inline(entries)).groupBy("_col", "_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_h").isNull()).alias("nulls"),
        F.hll_sketch_agg("_h", F.lit(registers)).alias("sketch"),
    )
    return some.groupBy("_col").agg(
        F.sum("rows").alias("rows"),
        F.sum("nulls").alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_estimate"),
    )


def profile_tables(tables: Mapping[str, DataFrame], rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row per column of every table: rows, exact nulls and a distinct estimate.

    Each table is aggregated on its own; the column list of all tables, one
    row per column of the schemas, is built once and the aggregates are joined
    onto it, which keeps every column, also of an empty table.
    """
    if not tables:
        raise ValueError("no tables to profile")
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame(
        [(t, i, c) for t, df in tables.items() for i, c in enumerate(df.columns)],
        "table_name string, _col int, column_name string",
    )
    sketches = reduce(
        lambda a, b: a.unionByName(b),
        [column_sketches(df, rsd).select(F.lit(t).alias("table_name"), "*") for t, df in tables.items()],
    )
    joined = F.broadcast(names).join(sketches, ["table_name", "_col"], "left")
    return joined.select(
        "table_name",
        "column_name",
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("nulls", F.lit(0).cast("bigint")).alias("nulls"),
        F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate"),
    )


def profile_table(name: str, df: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """The profile of one table (see ``profile_tables``)."""
    return profile_tables({name: df}, rsd)
