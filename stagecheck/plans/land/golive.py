"""Split audited staging data into the rows that may load and those held back.

A row may load when it fails no check and everything it belongs to may load as
well: a tract needs its agreement, a payee its provision and its owner, a link
both its ends. Tables are decided parents first, so each needs one join per
parent, against the ids that may load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecheck.functions.verdict import FAIL, norm
from stagecheck.operators.table import HIT, mark_matches
from stagecheck.plans.checks import Tables
from stagecheck.plans.land import params
from stagecheck.plans.land.pack import AGREEMENT, ASSET, ASSET_INTEREST, CROSS_REFERENCE, DOI, OWNER, PAYEE, PROVISION, TRACT
from stagecheck.plans.land.queries import land_qc_log
from stagecheck.sources.reader import read_table
from stagecheck.sources.storage import shared_folder, stored

LOAD, HOLD = "load", "hold"

# Every table that loads, after all those it depends on, with the area of its checks.
AREAS = {
    "agreement": AGREEMENT,
    "agreement_tract": TRACT,
    "tract_doi": DOI,
    "provision": PROVISION,
    "owner_master": OWNER,
    "payee": PAYEE,
    "asset": ASSET,
    "asset_interest": ASSET_INTEREST,
    "cross_reference": CROSS_REFERENCE,
}
DUPLICATES = "asset_interest_duplicates"
END_TABLES = {"AGR": "agreement", "CON": "agreement", "AST": "asset"}  # by type code of a link's end


def failures(log: DataFrame, interests: DataFrame) -> DataFrame:
    """``area, record_id, failed``: the ids of the checks that each record fails.

    The log names the first of several equal interest lines. That one may load;
    the others fail in its place.
    """
    failed = log.where((F.col("status") == FAIL) & F.col("record_id").isNotNull()).select("area", "record_id", "check_id")
    repeated = F.col("check_id") == DUPLICATES
    lines = interests.select(F.col("asset_interest_id").alias("record_id"), F.struct("asset_id", *params.ASSET_INTEREST_VALUES).alias("line"))
    first = lines.join(failed.where(repeated), "record_id", "left_semi").select("line", F.col("record_id").alias("first"))
    others = lines.join(first, "line").where("record_id != first").select(F.lit(ASSET_INTEREST).alias("area"), "record_id", F.lit(DUPLICATES).alias("check_id"))
    return failed.where(~repeated).union(others).groupBy("area", "record_id").agg(F.sort_array(F.collect_set("check_id")).alias("failed"))


def go_live_split(t: Tables, log: DataFrame) -> dict[str, DataFrame]:
    """Per table ``record_id, failed_checks, decision, reasons``, one row per row.

    ``reasons`` lists the failed checks and the unmet needs of a row that is
    held. A NULL or unknown id meets no need; CHECK verdicts hold nothing back.
    Record ids are unique in their tables.
    """
    failed = stored(failures(log, t["asset_interest"]), "failed-checks")
    done: dict[str, DataFrame] = {}

    def need(rows: DataFrame, what: str, keys: list[Column], found: DataFrame, unless: Column | None = None) -> DataFrame:
        """Add what is missing to ``unmet`` where no row of ``found`` has the keys."""
        marked = mark_matches(rows, keys, [F.col(c) for c in found.columns], found, row_hash=F.col("record_id"))
        missing = ~F.col(HIT) if unless is None else ~F.col(HIT) & ~unless
        return marked.withColumn("unmet", F.when(missing, F.array_append("unmet", F.lit(f"needs {what}"))).otherwise(F.col("unmet"))).drop(HIT)

    def loading(table: str) -> DataFrame:
        return done[table].where(F.col("decision") == LOAD).select("record_id")

    def parent(table: str, key: str, what: str):
        return lambda rows: need(rows, what, [F.col(key)], loading(table))

    def owner(rows: DataFrame) -> DataFrame:
        owners = t["owner_master"].join(loading("owner_master"), F.col("owner_id") == F.col("record_id"), "left_semi")
        return need(rows, "its owner", [norm("owner_number")], owners.select(norm("owner_number").alias("owner_number")))

    def ends(rows: DataFrame) -> DataFrame:
        found = reduce(DataFrame.union, [loading(table).select(F.lit(code).alias("code"), "record_id") for code, table in END_TABLES.items()])
        for end in ("parent", "child"):
            tract = F.col(f"{end}_tract_id")
            rows = need(rows, f"its {end}", [norm(f"{end}_type_code"), F.col(f"{end}_id")], found)
            rows = need(rows, f"its {end} tract", [tract], loading("agreement_tract"), unless=F.coalesce(tract, F.lit(0)) == 0)
        return rows

    link = [f"{end}_{part}" for end in ("parent", "child") for part in ("type_code", "id", "tract_id")]
    needs = {
        "agreement_tract": (["agreement_id"], [parent("agreement", "agreement_id", "its agreement")]),
        "tract_doi": (["agreement_tract_id"], [parent("agreement_tract", "agreement_tract_id", "its tract")]),
        "provision": (["agreement_id"], [parent("agreement", "agreement_id", "its agreement")]),
        "payee": (["agreement_provision_id", "owner_number"], [parent("provision", "agreement_provision_id", "its provision"), owner]),
        "asset_interest": (["asset_id"], [parent("asset", "asset_id", "its well")]),
        "cross_reference": (link, [ends]),
    }
    for table, area in AREAS.items():
        columns, steps = needs.get(table, ([], []))
        own = failed.where(F.col("area") == area).select("record_id", "failed")
        rows = t[table].select(F.col(t[table].columns[0]).alias("record_id"), *columns).join(own, "record_id", "left")
        rows = rows.withColumn("unmet", F.array().cast("array<string>"))
        for step in steps:
            rows = step(rows)
        failed_ids = F.coalesce("failed", F.array().cast("array<string>"))
        reasons = F.concat(failed_ids, "unmet")
        decided = rows.select(
            "record_id",
            F.size(failed_ids).cast("bigint").alias("failed_checks"),
            F.when(F.size(reasons) == 0, LOAD).otherwise(HOLD).alias("decision"),
            reasons.alias("reasons"),
        )
        done[table] = stored(decided, f"decided-{table}")
    return done


def write_split(t: Tables, decisions: dict[str, DataFrame], out: str) -> None:
    """Write each table twice: to ``load/`` with its columns unchanged, and to ``quarantine/`` with ``hold_reasons`` added."""
    for table, decided in decisions.items():
        rows = t[table]
        key = rows[rows.columns[0]]
        loading, held = (decided.where(F.col("decision") == d).select(F.col("record_id").alias("_held"), F.col("reasons").alias("hold_reasons")) for d in (LOAD, HOLD))
        rows.join(loading, key == F.col("_held"), "left_semi").write.parquet(f"{out}/load/{table}.parquet")
        rows.join(held, key == F.col("_held")).drop("_held").write.parquet(f"{out}/quarantine/{table}.parquet")


def land_go_live_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit the land tables, write the rows to load and the quarantine, and return every row's decision.

    Both are written under ``out``, by default a new folder in the session's shared one.
    """
    tables = {name: read_table(spark, folder, name) for name in AREAS}
    decisions = go_live_split(tables, land_qc_log(spark, folder))
    write_split(tables, decisions, out or shared_folder(spark, "go-live"))
    parts = [df.select(F.lit(name).alias("table_name"), "record_id", "failed_checks", "decision") for name, df in decisions.items()]
    return reduce(DataFrame.union, parts)
