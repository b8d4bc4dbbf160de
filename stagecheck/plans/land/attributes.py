"""Attributes of land records, by which their failures are compared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecheck.functions.verdict import norm
from stagecheck.plans.checks import RowCheck, Tables
from stagecheck.plans.land.pack import LAND_PACK
from stagecheck.plans.land.queries import land_tables
from stagecheck.plans.patterns import failure_patterns
from stagecheck.plans.suite import audit_log
from stagecheck.sources.storage import stored

#: The record that a record belongs to, and the column that names it.
BELONGS_TO = {
    "agreement_tract": ("agreement", "agreement_id"),
    "tract_doi": ("agreement_tract", "agreement_tract_id"),
    "provision": ("agreement", "agreement_id"),
    "payee": ("provision", "agreement_provision_id"),
    "asset_interest": ("asset", "asset_id"),
}

#: The table of a check's ``record_id``, for checks over several rows.
RECORDS = {
    "agreement_code_combination": "agreement", "tract_on_land_grid": "agreement_tract", "tract_lessor_and_company_interest": "agreement_tract",
    "doi_company_interest_type": "tract_doi", "payment_has_payee": "provision", "provision_amount_matches_payees": "provision",
    "payee_owner_exists": "payee", "asset_interest_duplicates": "asset_interest", "well_reconciliation": "asset",
    "owner_reconciliation": "owner_master", "cross_reference_reciprocal": "cross_reference",
}


def is_attribute(column: str, kind: str) -> bool:
    return kind == "string" and (column.endswith(("_code", "_unit")) or column in ("state_abbr", "county"))


def item(name: str, value: Column) -> Column:
    """An attribute as text; NULL is a value like others."""
    return F.coalesce(F.concat(F.lit(f"{name}="), norm(value)), F.lit(f"{name} is null"))


def attributes(t: Tables, table: str) -> tuple[DataFrame, list[str]]:
    """The table's id as ``id`` with its own attributes and those of all it belongs to, and their names."""
    df = t[table]
    own = [c for c, kind in df.dtypes if is_attribute(c, kind)]
    names = [f"{table}.{c}" for c in own]
    columns = [F.col(df.columns[0]).alias("id"), *[F.col(c).alias(n) for c, n in zip(own, names)]]
    if table not in BELONGS_TO:
        return df.select(*columns), names
    owner, key = BELONGS_TO[table]
    above, more = attributes(t, owner)
    return df.select(*columns, F.col(key).alias("_of")).join(above.withColumnRenamed("id", "_of"), "_of", "left").drop("_of"), names + more


def qc_failure_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Codes, units and places that the failures of each check have in common, alone or up to three together."""
    t = land_tables(spark, folder)
    log = stored(audit_log(t, LAND_PACK).where("status IN ('PASS', 'FAIL') AND record_id IS NOT NULL").select("check_id", "record_id", "status"), "judged-records")
    checks_of: dict[str, list[str]] = {}
    for check in LAND_PACK:
        table = check.table if isinstance(check, RowCheck) else RECORDS.get(check.check_id)
        if table:
            checks_of.setdefault(table, []).append(check.check_id)
    parts = []
    for table, checks in checks_of.items():
        found, names = attributes(t, table)
        if names:
            items = F.array(*[item(n, F.col(f"`{n}`")) for n in sorted(names)])
            own = log.where(F.col("check_id").isin(checks))
            parts.append(own.join(found.select("id", items.alias("items")), F.col("record_id") == F.col("id")).select("check_id", "status", "items"))
    patterns = failure_patterns(reduce(lambda a, b: a.union(b), parts))
    return patterns.withColumn("pattern", F.array_join("pattern", "; "))
