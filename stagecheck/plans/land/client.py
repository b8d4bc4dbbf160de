"""The whole land audit for one client: land and setup checks under the client's own codes and limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagecheck.plans.land import params
from stagecheck.plans.land.pack import build_pack
from stagecheck.plans.land.params import ClientCodes
from stagecheck.plans.land.queries import exported_log
from stagecheck.plans.land.setup import land_pack_for
from stagecheck.plans.land.setup_queries import setup_tables
from stagecheck.plans.suite import run_audit
from stagecheck.sources.schemas import LAND_SCHEMAS, SETUP_SCHEMAS

# A client that pays shut-in royalties, leases surface rights, holds its active
# tracts as minerals, and carries well interests of up to 200 in total.
SURFACE_LESSEE = ClientCodes(
    payment_types=(*params.PAYMENT_TYPES, "SHUTIN"),
    allowed_code_sets=(*params.ALLOWED_CODE_SETS, (("LSE",), ("OGL",), ("SURF",), ("ACT",))),
    status_category=params.STATUS_CATEGORY | {"ACT": "MIN"},
    interest_total_limit=200,
)


def land_client_audit(spark: SparkSession, folder: str, codes: ClientCodes = SURFACE_LESSEE) -> DataFrame:
    """Run all land and setup checks, store the log and the checklist report, and return the log.

    Company codes come from the client's company list in the folder, all other
    codes and limits from ``codes``. A missing table stops the run with its name.
    """
    tables = setup_tables(spark, folder, tuple(LAND_SCHEMAS | SETUP_SCHEMAS))
    return exported_log(run_audit(tables, land_pack_for(tables, build_pack(codes))))
