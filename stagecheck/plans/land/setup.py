"""Checks on the client's setup tables, added to the land pack when those tables exist.

Setup tables describe the client rather than its leases and wells: its
companies, operating areas with their teams and tracts, geological basins and
prospects, the tracts of each well, owner addresses and the parties a
provision is billed to. Many staging loads carry only some of them, so each
check here joins the audit only when every table it reads is present
(``land_pack_for``); with none of them the land pack runs unchanged.

The checks use the same operators as the rest of the pack: row checks fuse
into one projection per table, and parent-child checks join each parent to
the distinct keys of its children.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.functions.verdict import FAIL, norm, text
from stagecheck.operators import row, table
from stagecheck.plans.checks import Check, FrameCheck, Pack, RowCheck, Tables
from stagecheck.plans.land.pack import ASSET, DOI, LAND_PACK, OWNER, PROVISION

COMPANY = "Company"
BASIN = "AreaGeoBasin"
HIERARCHY = "AreaHierarchy"
AREA = "Area"
AREA_TRACT = "AreaTract"
ASSET_TRACT = "AssetTract"

# Legal-location columns that identify a well tract, besides the well itself.
ASSET_TRACT_LOCATION = (
    "state_abbr", "county", "twp", "twpdir", "rng", "rngdir", "sec", "block",
    "abstract", "survey", "quartering", "asset_tract_legal", "lot",
)
ASSET_TRACT_NUMBER_COLUMNS = ("twp", "rng")


def asset_tract_key() -> list[Column]:
    """Duplicate key of a well tract: NULL well as -1, NULL numbers as 0, NULL text as ''.

    Text is compared trimmed and case-blind, like every code in the pack.
    """
    keys = [F.coalesce(F.col("asset_id"), F.lit(-1).cast("bigint")).alias("asset_id")]
    for c in ASSET_TRACT_LOCATION:
        if c in ASSET_TRACT_NUMBER_COLUMNS:
            keys.append(F.coalesce(F.col(c), F.lit(0)).alias(c))
        else:
            keys.append(norm(F.coalesce(F.col(c), F.lit(""))).alias(c))
    return keys


def company_list_populated(t: Tables) -> DataFrame:
    return table.not_empty(t["company"], FAIL, "the company list is empty")


def provision_has_bill_to(t: Tables) -> DataFrame:
    return table.has_child(
        t["provision"].select("agreement_provision_id"), "agreement_provision_id", F.col("agreement_provision_id"),
        t["provision_bill_to"], F.col("agreement_provision_id"), "provision has no bill-to party",
    )


def basin_list_populated(t: Tables) -> DataFrame:
    return table.not_empty(t["area_geo_basin"], FAIL, "the basin list is empty")


def basin_has_formation(t: Tables) -> DataFrame:
    return table.has_child(
        t["area_geo_basin"], "area_geo_basin_id", F.col("area_geo_basin_id"),
        t["area_geo_basin_formation"], F.col("area_geo_basin_id"), "basin has no formation",
    )


def prospect_list_populated(t: Tables) -> DataFrame:
    return table.not_empty(t["area_hierarchy"], FAIL, "the prospect list is empty")


def area_has_team(t: Tables) -> DataFrame:
    return table.has_child(
        t["area"].select("area_id"), "area_id", F.col("area_id"),
        t["area_team"], F.col("area_id"), "area has no team",
    )


def area_has_tract(t: Tables) -> DataFrame:
    return table.has_child(
        t["area"].select("area_id"), "area_id", F.col("area_id"),
        t["area_tract"], F.col("area_id"), "area has no tract",
    )


def asset_area_exists(t: Tables) -> DataFrame:
    message = F.concat(F.lit("area "), text("area_id"), F.lit(" is not an operating area"))
    return table.references(
        t["asset"].select("asset_id", "area_id"), "asset_id", F.col("area_id"),
        t["area"], F.col("area_id"), message,
    )


def asset_tract_duplicates(t: Tables) -> DataFrame:
    groups = table.no_duplicates(t["asset_tract"], "asset_tract_id", asset_tract_key())
    return groups.select("record_id", "rows", "status", "message")


def owner_has_address(t: Tables) -> DataFrame:
    return table.has_child(
        t["owner_master"].select("owner_id"), "owner_id", F.col("owner_id"),
        t["owner_address"], F.col("owner_id"), "owner has no address",
    )


def company_name_in_company_table(t: Tables) -> DataFrame:
    """Company interests whose owner name is no code of the company table; a NULL name FAILs."""
    doi = t["tract_doi"].where(F.col("company_int") == 1).select("agreement_tract_doi_id", "owner_name")
    message = F.concat(F.lit("unknown company name: "), text("owner_name"))
    return table.references(
        doi, "agreement_tract_doi_id", norm("owner_name"), t["company"], norm("company_code"), message,
    )


# With the company table loaded, company names are checked against it instead
# of the pack's list of company codes.
COMPANY_NAME_FROM_TABLE = FrameCheck(
    "doi_company_name_known", DOI, "Company interests name one of the client's company codes",
    ("tract_doi", "company"), company_name_in_company_table,
    guidance="codes are those of the company table",
)


def build_setup_checks() -> Pack:
    checks = (
        FrameCheck(
            "company_list_populated", COMPANY, "The client's company list is loaded",
            ("company",), company_list_populated,
        ),
        FrameCheck(
            "provision_has_bill_to", PROVISION, "Every provision has a party it is billed to",
            ("provision", "provision_bill_to"), provision_has_bill_to,
        ),
        FrameCheck(
            "basin_list_populated", BASIN, "The geological basin list is loaded",
            ("area_geo_basin",), basin_list_populated,
        ),
        FrameCheck(
            "basin_has_formation", BASIN, "Every basin has at least one formation",
            ("area_geo_basin", "area_geo_basin_formation"), basin_has_formation,
        ),
        FrameCheck(
            "prospect_list_populated", HIERARCHY, "The prospect list is loaded",
            ("area_hierarchy",), prospect_list_populated,
        ),
        RowCheck(
            "area_hierarchy_basin_required", HIERARCHY, "Every prospect names its basin",
            "area_hierarchy", "area_hierarchy_id", lambda: row.required("area_geo_basin_id"),
        ),
        FrameCheck(
            "area_has_team", AREA, "Every operating area has a team",
            ("area", "area_team"), area_has_team,
        ),
        RowCheck(
            "area_hierarchy_required", AREA, "Every operating area belongs to a prospect",
            "area", "area_id", lambda: row.required("area_hierarchy_id"),
        ),
        RowCheck(
            "area_complete", AREA, "Every operating area has its name, legal description and description",
            "area", "area_id", lambda: row.complete(["area_name", "area_legal", "area_description"]),
        ),
        FrameCheck(
            "area_has_tract", AREA, "Every operating area has at least one tract",
            ("area", "area_tract"), area_has_tract,
        ),
        RowCheck(
            "area_tract_complete", AREA_TRACT,
            "Every area tract has state, county, legal description and allocation factor",
            "area_tract", "area_tract_id",
            lambda: row.complete(["state_abbr", "county", "tract_legal", "allocation_factor"]),
        ),
        RowCheck(
            "area_tract_number_digits", AREA_TRACT, "Area tract numbers have four digits",
            "area_tract", "area_tract_id", lambda: row.digits("area_tract_number", 4),
        ),
        FrameCheck(
            "asset_area_exists", ASSET, "Every well's area is an operating area",
            ("asset", "area"), asset_area_exists,
        ),
        RowCheck(
            "asset_tract_complete", ASSET_TRACT,
            "Every well tract has state, county, legal description and allocation factor",
            "asset_tract", "asset_tract_id",
            lambda: row.complete(["state_abbr", "county", "asset_tract_legal", "allocation_factor"]),
        ),
        FrameCheck(
            "asset_tract_duplicates", ASSET_TRACT, "No well tract is loaded twice at the same legal location",
            ("asset_tract",), asset_tract_duplicates,
        ),
        RowCheck(
            "asset_tract_number_digits", ASSET_TRACT, "Well tract numbers have four digits",
            "asset_tract", "asset_tract_id", lambda: row.digits("asset_tract_number", 4),
        ),
        FrameCheck(
            "owner_has_address", OWNER, "Every owner has at least one address",
            ("owner_master", "owner_address"), owner_has_address,
        ),
    )
    return Pack("land setup", checks)


SETUP_CHECKS = build_setup_checks()


def land_pack_for(tables: Iterable[str], pack: Pack = LAND_PACK) -> Pack:
    """The land pack, or a client's own, plus every setup check whose tables are all among ``tables``.

    When the company table is among them, the company-name check reads its
    codes from there rather than from the pack's parameter list.
    """
    present = set(tables)
    swap = {COMPANY_NAME_FROM_TABLE.check_id: COMPANY_NAME_FROM_TABLE} if set(COMPANY_NAME_FROM_TABLE.reads) <= present else {}
    base = [swap.get(c.check_id, c) for c in pack]
    extra: list[Check] = [c for c in SETUP_CHECKS if set(c.reads) <= present]
    return Pack(pack.name, (*base, *extra))
