"""Declared schemas of the land-records staging tables and accounting feeds.

Ids are ``bigint``; acres ``decimal(18,4)``; interests and shares
``decimal(18,8)``; money ``decimal(18,2)``. Every column is nullable in the
declaration; which columns are never NULL is a property of the data, not
something the audit assumes.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
INT = IntegerType()
DATE = DateType()
ACRES = DecimalType(18, 4)
SHARE = DecimalType(18, 8)
MONEY = DecimalType(18, 2)
STAMP = TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AGREEMENT = _schema(
    ("agreement_id", ID),
    ("agreement_name", TEXT),
    ("agreement_class_code", TEXT),
    ("agreement_type_code", TEXT),
    ("agreement_rights_type_code", TEXT),
    ("term", INT),
    ("term_unit", TEXT),
    ("expire_date_calc", DATE),
    ("extended_term", INT),
    ("extended_term_unit", TEXT),
    ("extended_exp_date_calc", DATE),
)

AGREEMENT_TRACT = _schema(
    ("agreement_tract_id", ID),
    ("agreement_id", ID),
    ("area_id", ID),
    ("agreement_tract_number", TEXT),
    ("agreement_tract_status_code", TEXT),
    ("formation_from_calc", TEXT),
    ("formation_to_calc", TEXT),
    ("formations_calc", TEXT),
    ("state_abbr", TEXT),
    ("county", TEXT),
    ("twp", INT),
    ("twpdir", TEXT),
    ("rng", INT),
    ("sec", TEXT),
    ("survey", TEXT),
    ("abstract", TEXT),
    ("block", TEXT),
    ("parcel_id", TEXT),
    ("gross_acres", ACRES),
    ("gross_reported_acres", ACRES),
    ("first_party_net_acres_calc", ACRES),
    ("group_net_acres_calc", ACRES),
    ("company_net_acres_calc", ACRES),
    ("company_nria_calc", ACRES),
    ("responsible_net_acres_calc", ACRES),
    ("net_mineral_acres_calc", ACRES),
)

TRACT_DOI = _schema(
    ("agreement_tract_doi_id", ID),
    ("agreement_tract_id", ID),
    ("agreement_tract_doi_interest_type_code", TEXT),
    ("company_int", INT),
    ("billing_decimal", SHARE),
    ("conveyed_decimal", SHARE),
    ("owner_number", TEXT),
    ("owner_name", TEXT),
)

PROVISION = _schema(
    ("agreement_provision_id", ID),
    ("agreement_id", ID),
    ("agreement_provision_type_code", TEXT),
    ("yes_no", TEXT),
    ("first_call_date", DATE),
    ("last_call_date", DATE),
    ("frequency", INT),
    ("frequency_unit", TEXT),
    ("provision_amount", MONEY),
    ("agreement_paid_by_code", TEXT),
    ("agreement_jib_category_code", TEXT),
)

PAYEE = _schema(
    ("agreement_payee_id", ID),
    ("agreement_provision_id", ID),
    ("payee_amount", MONEY),
    ("owner_number", TEXT),
    ("payment_method_code", TEXT),
)

OWNER_MASTER = _schema(
    ("owner_id", ID),
    ("owner_number", TEXT),
    ("owner_name", TEXT),
)

ACCTG_OWNER = _schema(
    ("owner_number", TEXT),
    ("owner_name", TEXT),
    ("extracted_at", STAMP),
)

ASSET = _schema(
    ("asset_id", ID),
    ("asset_number", TEXT),
    ("asset_name", TEXT),
    ("asset_class_code", TEXT),
    ("asset_type_code", TEXT),
    ("asset_status_code", TEXT),
    ("area_id", ID),
    ("api_number", TEXT),
    ("wi_calc", SHARE),
    ("orri_calc", SHARE),
    ("ri_calc", SHARE),
    ("nrioil_calc", SHARE),
    ("nrigas_calc", SHARE),
    ("apo_wi_calc", SHARE),
    ("apo_nri_calc", SHARE),
)

ACCTG_WELL = _schema(
    ("well_number", TEXT),
    ("wi", SHARE),
    ("orri", SHARE),
    ("ri", SHARE),
    ("nrioil", SHARE),
    ("nrigas", SHARE),
    ("apo_wi", SHARE),
    ("apo_nri", SHARE),
    ("extracted_at", STAMP),
)

ASSET_INTEREST = _schema(
    ("asset_interest_id", ID),
    ("asset_id", ID),
    ("wi", SHARE),
    ("orri", SHARE),
    ("ri", SHARE),
    ("nrioil", SHARE),
    ("nrigas", SHARE),
    ("apo_wi", SHARE),
    ("apo_nrioil", SHARE),
    ("apo_nrigas", SHARE),
    ("apo_ori", SHARE),
    ("apo_ri", SHARE),
    ("bcpwi", SHARE),
    ("acpwi", SHARE),
)

CROSS_REFERENCE = _schema(
    ("cross_reference_id", ID),
    ("parent_type_code", TEXT),
    ("parent_id", ID),
    ("parent_tract_id", ID),
    ("child_type_code", TEXT),
    ("child_id", ID),
    ("child_tract_id", ID),
)

LAND_GRID = _schema(
    ("lv_landgrid_id", ID),
    ("state_abbr", TEXT),
    ("county", TEXT),
    ("twp", INT),
    ("twpdir", TEXT),
    ("rng", INT),
    ("sec", TEXT),
    ("survey", TEXT),
    ("abstract", TEXT),
    ("block", TEXT),
    ("parcel_id", TEXT),
)

LAND_SCHEMAS: dict[str, StructType] = {
    "agreement": AGREEMENT,
    "agreement_tract": AGREEMENT_TRACT,
    "tract_doi": TRACT_DOI,
    "provision": PROVISION,
    "payee": PAYEE,
    "owner_master": OWNER_MASTER,
    "acctg_owner": ACCTG_OWNER,
    "asset": ASSET,
    "acctg_well": ACCTG_WELL,
    "asset_interest": ASSET_INTEREST,
    "cross_reference": CROSS_REFERENCE,
    "land_grid": LAND_GRID,
}

# The two extracts of the accounting system; all other tables are staging tables.
FEEDS = ("acctg_owner", "acctg_well")

# Setup tables: the client's companies, operating areas with their teams and
# tracts, geological basins, prospects, well tracts, owner addresses and the
# parties provisions are billed to. Their checks join the audit when present.

COMPANY = _schema(("company_id", ID), ("company_code", TEXT))

PROVISION_BILL_TO = _schema(("agreement_provision_bill_to_id", ID), ("agreement_provision_id", ID))

AREA_GEO_BASIN = _schema(("area_geo_basin_id", ID))

AREA_GEO_BASIN_FORMATION = _schema(("area_geo_basin_formation_id", ID), ("area_geo_basin_id", ID))

AREA_HIERARCHY = _schema(("area_hierarchy_id", ID), ("area_geo_basin_id", ID))

AREA = _schema(
    ("area_id", ID),
    ("area_hierarchy_id", ID),
    ("area_name", TEXT),
    ("area_legal", TEXT),
    ("area_description", TEXT),
)

AREA_TEAM = _schema(("area_team_id", ID), ("area_id", ID))

AREA_TRACT = _schema(
    ("area_tract_id", ID),
    ("area_id", ID),
    ("area_tract_number", TEXT),
    ("state_abbr", TEXT),
    ("county", TEXT),
    ("tract_legal", TEXT),
    ("allocation_factor", SHARE),
)

ASSET_TRACT = _schema(
    ("asset_tract_id", ID),
    ("asset_id", ID),
    ("asset_tract_number", TEXT),
    ("state_abbr", TEXT),
    ("county", TEXT),
    ("twp", INT),
    ("twpdir", TEXT),
    ("rng", INT),
    ("rngdir", TEXT),
    ("sec", TEXT),
    ("block", TEXT),
    ("abstract", TEXT),
    ("survey", TEXT),
    ("quartering", TEXT),
    ("lot", TEXT),
    ("asset_tract_legal", TEXT),
    ("allocation_factor", SHARE),
)

OWNER_ADDRESS = _schema(("owner_address_id", ID), ("owner_id", ID))

SETUP_SCHEMAS: dict[str, StructType] = {
    "company": COMPANY,
    "provision_bill_to": PROVISION_BILL_TO,
    "area_geo_basin": AREA_GEO_BASIN,
    "area_geo_basin_formation": AREA_GEO_BASIN_FORMATION,
    "area_hierarchy": AREA_HIERARCHY,
    "area": AREA,
    "area_team": AREA_TEAM,
    "area_tract": AREA_TRACT,
    "asset_tract": ASSET_TRACT,
    "owner_address": OWNER_ADDRESS,
}
