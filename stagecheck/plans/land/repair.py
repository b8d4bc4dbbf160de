"""Correct the audit failures that have a standard remedy.

Usual defaults, company interest types, number formats and missing reverse
links can be mended by rule. Only values that fail their check change, and
every change is listed, so that a reviewer can follow it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecheck.functions.verdict import FAIL, norm
from stagecheck.operators.row import digits
from stagecheck.plans.checks import Tables
from stagecheck.plans.land.pack import LINK_COLUMNS, company_interest_type, link_end, reciprocal_links
from stagecheck.plans.land.params import ClientCodes
from stagecheck.sources.reader import read_table
from stagecheck.sources.storage import shared_folder, stored

TABLES = ("agreement", "agreement_tract", "tract_doi", "asset", "cross_reference", "area_tract", "asset_tract")
WRONG_TYPE = "_wrong_type"


def default(column: str, value: str) -> Column:
    return F.when(F.col(column).isNull(), value)


def reformatted(column: str, length: int, filler: str, at_least: int) -> Column:
    """The digits of a value that isn't ``length`` digits, without ``filler`` characters and with leading zeros; NULL if others remain."""
    bare = F.regexp_replace(column, f"[{filler}]", "")
    mendable = (digits(column, length).status == FAIL) & bare.rlike(rf"\A[0-9]{{{at_least},{length}}}\z")
    return F.when(mendable, F.lpad(bare, length, "0"))


def remedies(codes: ClientCodes) -> Mapping[str, Mapping[str, Column]]:
    """Per table and column the new value as text, NULL where the old one stays."""
    kind = norm("agreement_tract_doi_interest_type_code")
    company_types = {plain: own for _, plain, own in codes.company_interest_type}
    own_type = F.coalesce(*[F.when(kind == plain, own) for plain, own in company_types.items()])
    return {
        "tract_doi": {"conveyed_decimal": default("conveyed_decimal", "1"), "agreement_tract_doi_interest_type_code": F.when(F.col(WRONG_TYPE), own_type)},
        "area_tract": {"allocation_factor": default("allocation_factor", "100"), "area_tract_number": reformatted("area_tract_number", 4, " \\n", 1)},
        "agreement_tract": {"agreement_tract_number": reformatted("agreement_tract_number", 4, " \\n", 1)},
        "asset_tract": {"asset_tract_number": reformatted("asset_tract_number", 4, " \\n", 1)},
        "asset": {"api_number": reformatted("api_number", 14, " -", 14)},
    }


def missing_reverse_links(links: DataFrame) -> DataFrame:
    """The first row of each distinct link that lacks its reverse, unless a type code is NULL."""
    one_way = reciprocal_links(links).where(F.col("status") == FAIL).select(F.col("record_id").alias("cross_reference_id"))
    lacking = links.select(*LINK_COLUMNS).join(one_way, "cross_reference_id", "left_semi").where("parent_type_code IS NOT NULL AND child_type_code IS NOT NULL")
    ends = F.struct(*[part.alias(f"{end}{i}") for end in ("parent", "child") for i, part in enumerate(link_end(end))])
    row = F.struct(*LINK_COLUMNS)
    return lacking.groupBy(ends.alias("ends")).agg(F.min_by(row, "cross_reference_id").alias("link")).select("link.*")


def with_reverse_links(links: DataFrame, lacking: DataFrame) -> DataFrame:
    """The links and a reverse for each of ``lacking``, under ids above all others; further columns of new rows are NULL."""
    ids = links.agg((F.max("cross_reference_id") - F.min("cross_reference_id") + 1).alias("span")).first()
    swapped = [F.col(f"{a}_{part}").alias(f"{b}_{part}") for a, b in (("child", "parent"), ("parent", "child")) for part in ("type_code", "id", "tract_id")]
    added = lacking.select((F.col("cross_reference_id") + F.lit(ids.span or 0)).alias("cross_reference_id"), *swapped)
    return links.unionByName(added, allowMissingColumns=True)


def repaired(t: Tables, codes: ClientCodes = ClientCodes()) -> tuple[dict[str, DataFrame], DataFrame]:
    """The corrected tables, with all their columns, and the list of corrections.

    A correction has ``table_name, record_id, column_name, old_value, new_value``.
    One that adds a reverse link names the link that lacked it and no column.
    Repairing the corrected tables again changes nothing. Ids are unique in their tables.
    """
    wrong = company_interest_type(t, codes).where(F.col("status") == FAIL).select(F.col("record_id").alias("_id")).distinct().withColumn(WRONG_TYPE, F.lit(True))
    wrong = stored(wrong, "plain-interest-types")
    doi = t["tract_doi"]
    given = dict(t) | {"tract_doi": doi.join(wrong, doi["agreement_tract_doi_id"] == wrong["_id"], "left").drop("_id")}
    after, changes = dict(t), []
    for name, columns in remedies(codes).items():
        df = given[name]
        kinds = dict(t[name].dtypes)
        after[name] = df.withColumns({c: F.coalesce(new.cast(kinds[c]), c) for c, new in columns.items()}).select(*t[name].columns)
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), new.alias("new_value")) for c, new in columns.items()])
        changes.append(df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("record_id"), F.inline(entries)).where("new_value IS NOT NULL"))
    lacking = stored(missing_reverse_links(t["cross_reference"]), "one-way-links")
    after["cross_reference"] = with_reverse_links(t["cross_reference"], lacking)
    nothing = [F.lit(None).cast("string").alias(c) for c in ("column_name", "old_value", "new_value")]
    changes.append(lacking.select(F.lit("cross_reference").alias("table_name"), F.col("cross_reference_id").alias("record_id"), *nothing))
    return after, reduce(DataFrame.union, changes)


def land_data_repair(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the corrected tables in full and return the list of corrections; the given tables stay as they are.

    They are written under ``out``, by default a new folder in the session's shared one.
    """
    after, changes = repaired({name: read_table(spark, folder, name) for name in TABLES})
    out = out or shared_folder(spark, "repaired")
    for name, df in after.items():
        df.write.parquet(f"{out}/{name}.parquet")
    return changes
