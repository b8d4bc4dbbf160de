"""Which agreements are ready for go-live, judged by the verdicts on them and on all that hangs on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecheck.functions.verdict import CHECK, FAIL, PASS
from stagecheck.plans.checks import Tables
from stagecheck.plans.land.pack import AGREEMENT, DOI, LAND_PACK, PAYEE, PROVISION, TRACT
from stagecheck.plans.land.queries import land_tables
from stagecheck.plans.suite import run_audit


def record_agreements(t: Tables) -> DataFrame:
    """The agreement of every audited record that has one: ``area, record_id, agreement_id``."""
    tracts = t["agreement_tract"].select("agreement_tract_id", "agreement_id")
    provisions = t["provision"].select("agreement_provision_id", "agreement_id")
    interests = t["tract_doi"].select("agreement_tract_doi_id", "agreement_tract_id")
    payees = t["payee"].select("agreement_payee_id", "agreement_provision_id")
    owned = (
        (AGREEMENT, t["agreement"], "agreement_id"),
        (TRACT, tracts, "agreement_tract_id"),
        (DOI, interests.join(tracts, "agreement_tract_id"), "agreement_tract_doi_id"),
        (PROVISION, provisions, "agreement_provision_id"),
        (PAYEE, payees.join(provisions, "agreement_provision_id"), "agreement_payee_id"),
    )
    parts = [df.select(F.lit(area).alias("area"), F.col(key).alias("record_id"), "agreement_id") for area, df, key in owned]
    return reduce(DataFrame.union, parts)


def agreement_status(log: DataFrame, t: Tables) -> DataFrame:
    """One row per agreement: its FAIL and CHECK verdicts, the checks it fails, and its worst status.

    Verdicts on an agreement's tracts, their interests, its provisions and their
    payees count for it. Only open verdicts are joined; an agreement without any
    is PASS. Record ids are unique in their tables.
    """
    issues = log.where((F.col("status") != PASS) & F.col("record_id").isNotNull()).select("area", "record_id", "check_id", "status")
    fails = F.col("status") == FAIL
    counts = (
        issues.join(record_agreements(t), ["area", "record_id"])
        .groupBy("agreement_id")
        .agg(
            F.count_if(fails).alias("failed_count"),
            F.count_if(F.col("status") == CHECK).alias("check_count"),
            F.countDistinct(F.when(fails, F.col("check_id"))).alias("failed_checks"),
        )
    )
    judged = t["agreement"].select("agreement_id").join(counts, "agreement_id", "left").na.fill(0, ["failed_count", "check_count", "failed_checks"])
    status = F.when(F.col("failed_count") > 0, FAIL).when(F.col("check_count") > 0, CHECK).otherwise(PASS)
    return judged.withColumn("status", status)


def agreement_go_live_status(spark: SparkSession, folder: str) -> DataFrame:
    """Go-live status of every agreement, from the land checks on agreements and what belongs to them."""
    own = LAND_PACK.subset([c.check_id for c in LAND_PACK if c.area in (AGREEMENT, TRACT, DOI, PROVISION, PAYEE)])
    tables = land_tables(spark, folder, own.reads)
    return agreement_status(run_audit(tables, own).log, tables)
