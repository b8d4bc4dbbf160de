"""Find which columns of a set of tables refer to which others, from their values alone.

All values are indexed once: each value with the columns that hold it. A column
refers to another if nearly all its values stand beside that other in the index.
Values are counted per column before they are shuffled, so a frequent one is a
single row, and no value has more entries than there are columns.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecheck.functions.verdict import norm
from stagecheck.plans.checks import Tables
from stagecheck.sources.reader import read_table
from stagecheck.sources.schemas import FEEDS, LAND_SCHEMAS
from stagecheck.sources.storage import stored

KINDS = ("bigint", "string")
STAGING_TABLES = (*LAND_SCHEMAS, "setup_entry", "area", "area_tract", "asset_tract")


def column_values(table: DataFrame, numbers: Mapping[str, int]) -> DataFrame:
    """``at, is_text, value, n``: how often each value occurs in each column of ``numbers``, by its number; NULLs left out."""
    kinds = dict(table.dtypes)
    entries = [
        F.struct(F.lit(at).alias("at"), F.lit(kinds[c] == "string").alias("is_text"), (norm(c) if kinds[c] == "string" else F.col(c).cast("string")).alias("value"))
        for c, at in numbers.items()
    ]
    values = table.select(F.inline(F.array(*entries))).where("value IS NOT NULL")
    return values.groupBy("at", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))


def references(tables: Tables, without_id: Collection[str] = (), most_missing_percent: int = 10) -> DataFrame:
    """One row per column that refers to another column of the same type.

    The other column holds no value twice, and at most ``most_missing_percent`` of
    the first one's distinct values are missing from it. A table's first column is
    its id and refers to nothing, except in tables ``without_id``. Text compares in
    upper case without trailing blanks; NULLs count nowhere.

    Columns: ``from_table, from_column, to_table, to_column``; ``distinct_values``
    of the first, the ``missing_values`` among them and the ``missing_rows`` that
    hold these; and ``choice``, which ranks the targets of a column: one of the same
    name first, then by fewest missing values, then the smallest.
    """
    # Every value is shuffled with the column that holds it, so columns go by numbers there.
    columns = [(name, c) for name, df in tables.items() for c, kind in df.dtypes if kind in KINDS]
    numbers = {name: {c: i for i, (table, c) in enumerate(columns) if table == name} for name in tables}
    values = stored(reduce(lambda a, b: a.union(b), [column_values(df, numbers[name]) for name, df in tables.items() if numbers[name]]), "column-values")
    sizes = stored(values.groupBy("at").agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("rows"), F.max("n").alias("most")), "column-sizes")
    sizes = F.broadcast(sizes)  # one row per column
    refers = ~F.col("at").isin([numbers[name][df.columns[0]] for name, df in tables.items() if name not in without_id and df.columns[0] in numbers[name]])
    marked = values.join(sizes.select("at", "most"), "at").select("is_text", "value", F.struct("at", "n", refers.alias("refers"), (F.col("most") == 1).alias("unique")).alias("own"))
    index = marked.groupBy("is_text", "value").agg(F.collect_list("own").alias("held"))
    pairs = (
        index.select(F.explode(F.filter("held", lambda x: x["refers"])).alias("a"), F.filter("held", lambda x: x["unique"]).alias("targets"))
        .select("a", F.explode("targets").alias("b"))
        .where("a.at != b.at")
    )
    shared = pairs.groupBy(F.col("a.at").alias("from"), F.col("b.at").alias("to")).agg(F.count(F.lit(1)).alias("found"), F.sum("a.n").alias("found_rows"))
    known = shared.join(sizes.select(F.col("at").alias("from"), "distinct", "rows"), "from").join(sizes.select(F.col("at").alias("to"), F.col("distinct").alias("size")), "to")
    enough = known.where((F.col("distinct") - F.col("found")) * 100 <= F.col("distinct") * most_missing_percent)
    named = lambda end, part: F.get(F.array(*[F.lit(c[part]) for c in columns]), F.col(end))
    found = enough.select(
        named("from", 0).alias("from_table"), named("from", 1).alias("from_column"), named("to", 0).alias("to_table"), named("to", 1).alias("to_column"),
        F.col("distinct").alias("distinct_values"), (F.col("distinct") - F.col("found")).alias("missing_values"), (F.col("rows") - F.col("found_rows")).alias("missing_rows"), "size",
    )
    order = Window.partitionBy("from_table", "from_column").orderBy(F.col("from_column") != F.col("to_column"), "missing_values", "size", "to_table", "to_column")
    return found.withColumn("choice", F.row_number().over(order)).drop("size")


def staging_reference_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """References between the columns of all staging and setup tables; the accounting extracts have no id."""
    return references({name: read_table(spark, folder, name) for name in STAGING_TABLES}, without_id=FEEDS)
