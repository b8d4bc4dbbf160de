"""Entry points of the land-records audit: each takes a session and a folder.

The folder holds the staging tables and feeds as ``<name>.parquet``. Every
function reads only the tables it needs, checked against their declared
schemas, and returns a lazy DataFrame (``land_qc_log``, ``land_qc_report`` and
``qc_log_export`` run jobs while building: the log and the export store a run
and read it back, and the report materializes the log's open rows).
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecheck.functions.verdict import norm
from stagecheck.operators.links import components
from stagecheck.operators.profile import profile_tables
from stagecheck.plans.checks import LOG_COLUMNS
from stagecheck.plans.export import read_log, write_run
from stagecheck.plans.land.localities import LOCALITIES
from stagecheck.plans.land.pack import LAND_PACK
from stagecheck.plans.land.setup import land_pack_for
from stagecheck.plans.reaudit import reaudit
from stagecheck.plans.report import REPORT_COLUMNS, SIGN_OFF_COLUMNS, checklist_report
from stagecheck.plans.review import area_summary, open_items
from stagecheck.plans.suite import AuditRun, new_run_id, run_audit
from stagecheck.sources.reader import read_tables
from stagecheck.sources.schemas import LAND_SCHEMAS, SETUP_SCHEMAS
from stagecheck.sources.storage import checkpoint_folder, shared_folder, stored


def land_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return read_tables(spark, folder, names if names is not None else list(LAND_SCHEMAS))


def check_frame(spark: SparkSession, folder: str, check_id: str) -> DataFrame:
    """One check of the pack on its own, with the columns that check documents."""
    check = LAND_PACK[check_id]
    return check.frame(land_tables(spark, folder, check.reads))


def audit_tables(spark: SparkSession, folder: str, setup: bool = False) -> dict[str, DataFrame]:
    """The land tables, and with ``setup`` the client's setup tables. All of them must be there."""
    schemas = LAND_SCHEMAS | SETUP_SCHEMAS if setup else LAND_SCHEMAS
    return read_tables(spark, folder, schemas=schemas)


def land_run(spark: SparkSession, folder: str, setup: bool = False) -> AuditRun:
    """One run of the land pack, with the setup checks where the caller asks for them."""
    tables = audit_tables(spark, folder, setup)
    return run_audit(tables, land_pack_for(tables))


def stored_run(run: AuditRun) -> AuditRun:
    """The run with its log stored by run id and status: what is derived from it does not audit again."""
    return replace(run, log=stored(run.log, "runs", by=["run_id", "status"]))


def agreement_name_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "agreement_name_by_class")


def agreement_term_complete(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "agreement_term_complete")


def agreement_code_combination(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "agreement_code_combination")


def tract_area_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "tract_area_required")


def tract_acreage_complete(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "tract_acreage_complete")


def tract_acreage_order(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "tract_acreage_order")


def tract_formation_complete(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "tract_formation_complete")


def tract_on_land_grid(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "tract_on_land_grid")


def tract_lessor_and_company_interest(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "tract_lessor_and_company_interest")


def agreement_tract_number_digits(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "agreement_tract_number_digits")


def doi_company_interest_type(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "doi_company_interest_type")


def doi_billing_decimal_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "doi_billing_decimal_required")


def doi_conveyed_decimal_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "doi_conveyed_decimal_required")


def doi_owner_number_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "doi_owner_number_required")


def doi_company_name_known(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "doi_company_name_known")


def provision_yes_no_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "provision_yes_no_required")


def payment_schedule_complete(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "payment_schedule_complete")


def payment_amount_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "payment_amount_required")


def payment_has_payee(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "payment_has_payee")


def provision_amount_matches_payees(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "provision_amount_matches_payees")


def provision_paid_by_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "provision_paid_by_required")


def provision_jib_category_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "provision_jib_category_required")


def payee_owner_exists(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "payee_owner_exists")


def payee_payment_method_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "payee_payment_method_required")


def asset_complete(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "asset_complete")


def asset_api_number_digits(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "asset_api_number_digits")


def asset_interest_total_limit(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "asset_interest_total_limit")


def asset_interest_complete(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "asset_interest_complete")


def asset_interest_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "asset_interest_duplicates")


def well_feed_populated(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "well_feed_populated")


def well_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "well_reconciliation")


def owner_number_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "owner_number_required")


def owner_feed_populated(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "owner_feed_populated")


def owner_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "owner_reconciliation")


def cross_reference_reciprocal(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "cross_reference_reciprocal")


def document_review_reminder(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "document_review_reminder")


def land_qc_log(spark: SparkSession, folder: str, setup: bool = False) -> DataFrame:
    """Every check of the pack over the tables: the audit log, as stored."""
    return stored_run(land_run(spark, folder, setup)).verdicts


def land_qc_report(spark: SparkSession, folder: str, setup: bool = False) -> DataFrame:
    """The reviewer's checklist, one row per check of the pack, with empty columns for the sign-off."""
    run = land_run(spark, folder, setup)
    return checklist_report(run.log, run.pack, sign_off_columns=True).select(*REPORT_COLUMNS, *SIGN_OFF_COLUMNS)


def reaudited(before: dict[str, DataFrame], after: dict[str, DataFrame], log: DataFrame) -> DataFrame:
    """Audit a corrected load from the earlier load and its log, and store the new log as a run of its own.

    Returns the stored log with ``carried``: true for verdicts taken from the earlier one.
    """
    at = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    run_id = new_run_id(at)
    merged = reaudit(LAND_PACK, before, after, log, LOCALITIES)
    stamped = merged.select(F.lit(run_id).alias("run_id"), F.lit(at).cast("timestamp_ntz").alias("checked_at"), *LOG_COLUMNS, "carried")
    return stored_run(AuditRun(run_id, at, LAND_PACK, stamped)).log.select(*LOG_COLUMNS, "carried")


def qc_open_items(spark: SparkSession, folder: str) -> DataFrame:
    """What a person must still work: every FAIL and CHECK verdict."""
    return open_items(land_run(spark, folder).log)


def qc_area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict counts per area and status."""
    return area_summary(land_run(spark, folder).log)


def exported_log(run: AuditRun) -> DataFrame:
    """Store a run's log and report under the shared folder and read the log back."""
    spark = run.log.sparkSession
    out = shared_folder(spark, "exports")
    write_run(run, lambda log: checklist_report(log, run.pack, sign_off_columns=True), out)
    return read_log(spark, out, run.run_id).select(*LOG_COLUMNS)


def qc_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a run of the land checks: its log and its report."""
    return exported_log(land_run(spark, folder))


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and a distinct estimate for every column of the audited tables."""
    return profile_tables(audit_tables(spark, folder))


def entity_key(kind: str):
    return F.concat(
        norm(F.col(f"{kind}_type_code")),
        F.lit("|"),
        F.col(f"{kind}_id").cast("string"),
        F.lit("|"),
        F.coalesce(F.col(f"{kind}_tract_id"), F.lit(0).cast("bigint")).cast("string"),
    )


def cross_reference_components(spark: SparkSession, folder: str) -> DataFrame:
    """Families of agreements, wells and tracts connected by any chain of links."""
    checkpoint_folder(spark)
    links = land_tables(spark, folder, ["cross_reference"])["cross_reference"]
    pairs = links.where(F.col("parent_type_code").isNotNull() & F.col("child_type_code").isNotNull()).select(
        entity_key("parent").alias("a"), entity_key("child").alias("b")
    )
    found = components(pairs, "a", "b")
    return found.select(F.col("node").alias("entity_key"), "component_id", "component_size")
