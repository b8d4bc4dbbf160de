"""Which rows of the land tables are judged together, per check that looks at more than one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.functions.verdict import norm
from stagecheck.plans.checks import Tables
from stagecheck.plans.land.pack import grid_key, link_end
from stagecheck.plans.reaudit import Locality


def location() -> Column:
    return F.struct(*[k.alias(f"k{i}") for i, k in enumerate(grid_key())])


def link() -> Column:
    """Both ends of a link, the same for its reverse."""
    parent, child = (F.struct(*[k.alias(f"k{i}") for i, k in enumerate(link_end(kind))]) for kind in ("parent", "child"))
    return F.sort_array(F.array(parent, child))


def tracts_of(agreements: DataFrame, before: Tables, after: Tables) -> DataFrame:
    """The tracts of agreements, in either load."""
    tracts = before["agreement_tract"].select("agreement_id", "agreement_tract_id").union(after["agreement_tract"].select("agreement_id", "agreement_tract_id"))
    return tracts.join(agreements.select("agreement_id"), "agreement_id", "left_semi").select("agreement_tract_id")


def same(column: str, *tables: str) -> dict:
    return {table: lambda: F.col(column) for table in tables}


LOCALITIES = {
    "agreement_code_combination": Locality(same("agreement_id", "agreement", "agreement_tract")),
    "tract_on_land_grid": Locality({"agreement_tract": location, "land_grid": location}, ("agreement_tract", "agreement_tract_id")),
    "tract_lessor_and_company_interest": Locality(same("agreement_tract_id", "agreement_tract", "tract_doi")),
    "doi_company_interest_type": Locality(
        same("agreement_tract_id", "tract_doi", "agreement_tract"), ("tract_doi", "agreement_tract_doi_id"), {"agreement": tracts_of}
    ),
    "payment_has_payee": Locality(same("agreement_provision_id", "provision", "payee")),
    "provision_amount_matches_payees": Locality(same("agreement_provision_id", "provision", "payee")),
    "payee_owner_exists": Locality(
        {"payee": lambda: norm("owner_number"), "owner_master": lambda: norm("owner_number")}, ("payee", "agreement_payee_id")
    ),
    "well_reconciliation": Locality({"asset": lambda: norm("asset_number"), "acctg_well": lambda: norm("well_number")}, ("asset", "asset_id")),
    "owner_reconciliation": Locality(
        {"owner_master": lambda: norm("owner_number"), "acctg_owner": lambda: norm("owner_number")}, ("owner_master", "owner_id")
    ),
    "asset_interest_duplicates": Locality(same("asset_id", "asset_interest"), ("asset_interest", "asset_interest_id")),
    "cross_reference_reciprocal": Locality({"cross_reference": link}, ("cross_reference", "cross_reference_id")),
}
