"""The setup-table checks over a folder that keeps the small setup lists in one table.

``setup_entry`` holds companies, basins, formations, prospects, teams, bill-to
parties and addresses, told apart by ``entry_type``. ``setup_tables`` gives each
list the form that the checks read. Every other function runs one check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecheck.plans.land.setup import SETUP_CHECKS
from stagecheck.sources.reader import read_table, read_tables
from stagecheck.sources.schemas import LAND_SCHEMAS, SETUP_SCHEMAS

# Entry type of each list. Its first column is the entry's id; the others keep their names.
ENTRY_TYPES = {
    "company": "COMPANY",
    "provision_bill_to": "BILLTO",
    "area_geo_basin": "BASIN",
    "area_geo_basin_formation": "FORMATION",
    "area_hierarchy": "PROSPECT",
    "area_team": "TEAM",
    "owner_address": "ADDRESS",
}


def setup_tables(spark: SparkSession, folder: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """The named tables, with setup lists taken from ``setup_entry``. A missing table is an error."""
    schemas = LAND_SCHEMAS | SETUP_SCHEMAS
    tables = read_tables(spark, folder, [n for n in names if n not in ENTRY_TYPES], schemas)
    for name in set(names) & set(ENTRY_TYPES):
        first, *others = schemas[name].fieldNames()
        entries = read_table(spark, folder, "setup_entry").where(F.col("entry_type") == ENTRY_TYPES[name])
        tables[name] = entries.select(F.col("setup_entry_id").alias(first), *others)
    return tables


def check_frame(spark: SparkSession, folder: str, check_id: str) -> DataFrame:
    check = SETUP_CHECKS[check_id]
    return check.frame(setup_tables(spark, folder, check.reads))


def company_list_populated(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "company_list_populated")


def provision_has_bill_to(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "provision_has_bill_to")


def basin_list_populated(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "basin_list_populated")


def basin_has_formation(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "basin_has_formation")


def prospect_list_populated(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "prospect_list_populated")


def area_hierarchy_basin_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "area_hierarchy_basin_required")


def area_has_team(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "area_has_team")


def area_hierarchy_required(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "area_hierarchy_required")


def area_complete(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "area_complete")


def area_has_tract(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "area_has_tract")


def area_tract_complete(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "area_tract_complete")


def area_tract_number_digits(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "area_tract_number_digits")


def asset_area_exists(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "asset_area_exists")


def asset_tract_complete(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "asset_tract_complete")


def asset_tract_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "asset_tract_duplicates")


def asset_tract_number_digits(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "asset_tract_number_digits")


def owner_has_address(spark: SparkSession, folder: str) -> DataFrame:
    return check_frame(spark, folder, "owner_has_address")
