"""How far the figures of two loads of the same tables lie apart, column by column.

Shares typed as percents, a currency changed or a default gone missing move a
whole column, while each value alone still looks valid. Every column of each
load is reduced to a quantile sketch, which merges across partitions, so the
loads are never sorted or joined row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stagecheck.plans.checks import Tables
from stagecheck.sources.storage import stored

SKETCH_SIZE = 4096  # gives ranks to within about 0.001
STEPS = 500  # a column's distribution is told by this many quantiles, each standing for an equal share of its values


def figures(name: str, table: DataFrame, later: bool) -> DataFrame:
    """``table_name, column_name, later, value``: one row per decimal column of every row."""
    columns = [f.name for f in table.schema if isinstance(f.dataType, DecimalType)]
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(later).alias("later"), F.col(c).cast("double").alias("value")) for c in columns]
    return table.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))


def distances(summaries: DataFrame) -> DataFrame:
    """The greatest difference between the loads' shares of values up to the same number, for columns with values in both."""
    ranks = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    sides = [F.struct(F.lit(sign).alias("sign"), F.kll_sketch_get_quantile_double(sketch, ranks).alias("points")) for sign, sketch in ((1, "earlier_sketch"), (-1, "later_sketch"))]
    both = summaries.where("earlier_values > 0 AND later_values > 0").select("table_name", "column_name", F.inline(F.array(*sides)))
    points = both.select("table_name", "column_name", "sign", F.explode("points").alias("point"))
    # Ordered by value alone, the sum at a point takes in all points equal to it.
    lead = F.sum("sign").over(Window.partitionBy("table_name", "column_name").orderBy("point"))
    return points.withColumn("lead", lead).groupBy("table_name", "column_name").agg((F.max(F.abs("lead")) / STEPS).alias("distance"))


def load_drift(earlier: Tables, later: Tables) -> DataFrame:
    """One row per decimal column: ``earlier_nulls`` and ``later_nulls``, and the ``distance`` between the loads.

    The null shares are exact, and NULL for a load without rows. The distance is
    that of Kolmogorov and Smirnov, from 0 for equal distributions to 1 for ranges
    that don't meet, to within 0.01. It is NULL if a load has no value in the column.
    Both loads have the same tables; decimal columns of the earlier one count.
    """
    spark = next(iter(earlier.values())).sparkSession
    names = [(name, f.name) for name, df in earlier.items() for f in df.schema if isinstance(f.dataType, DecimalType)]
    kept = {name: [c for n, c in names if n == name] for name, _ in names}
    loads = [figures(name, tables[name].select(*columns), tables is later) for name, columns in kept.items() for tables in (earlier, later)]
    new, value = F.col("later"), F.col("value")
    sides = {"earlier": ~new, "later": new}
    summaries = [
        column
        for side, own in sides.items()
        for column in (
            F.count_if(own).alias(f"{side}_rows"),
            F.count_if(own & value.isNotNull()).alias(f"{side}_values"),
            F.kll_sketch_agg_double(F.when(own, value), F.lit(SKETCH_SIZE)).alias(f"{side}_sketch"),
        )
    ]
    keys = ["table_name", "column_name"]
    found = stored(reduce(DataFrame.union, loads).groupBy(*keys).agg(*summaries), "column-sketches")
    nulls = [F.try_divide(F.col(f"{side}_rows") - F.col(f"{side}_values"), f"{side}_rows").alias(f"{side}_nulls") for side in sides]
    columns = spark.createDataFrame(names, "table_name string, column_name string")
    return columns.join(found, keys, "left").join(distances(found), keys, "left").select(*keys, *nulls, "distance")
