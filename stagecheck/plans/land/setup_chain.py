"""The setup behind every agreement tract: area, team, prospect, basin and formations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecheck.functions.verdict import FAIL, PASS, lookup_key, probe_key
from stagecheck.operators.table import HIT, mark_matches
from stagecheck.plans.checks import Tables
from stagecheck.plans.land.setup_queries import setup_tables

# The pieces of setup, in the order in which one leads to the next.
CHAIN = ("area", "team", "prospect", "basin", "formation")


def area_pieces(t: Tables) -> DataFrame:
    """How many pieces of the chain each area has before the first gap: ``area_id, found``."""
    basin = [F.col("area_geo_basin_id")]
    prospects = t["area_hierarchy"].select("area_hierarchy_id", "area_geo_basin_id")
    prospects = mark_matches(prospects, basin, basin, t["area_geo_basin"]).withColumnRenamed(HIT, "has_basin")
    prospects = mark_matches(prospects, basin, basin, t["area_geo_basin_formation"]).withColumnRenamed(HIT, "has_formation")
    reached = F.when(~F.col("has_basin"), 3).when(~F.col("has_formation"), 4).otherwise(5)
    of_prospect = prospects.groupBy("area_hierarchy_id").agg(F.max(reached).alias("reached"))
    areas = t["area"].select("area_id", "area_hierarchy_id")
    areas = mark_matches(areas, [F.col("area_id")], [F.col("area_id")], t["area_team"]).join(of_prospect, "area_hierarchy_id", "left")
    found = F.when(~F.col(HIT), 1).otherwise(F.coalesce("reached", F.lit(2)))
    return areas.where("area_id IS NOT NULL").groupBy("area_id").agg(F.max(found).alias("found"))


def first_missing_setup(t: Tables) -> DataFrame:
    """One row per agreement tract: ``record_id``, the first ``missing`` piece of setup or NULL, and ``status``.

    A NULL id matches nothing. The chain is followed once per area, not per tract.
    """
    # The join key is built after the aggregate, so Spark can split an area that holds many tracts.
    areas = area_pieces(t).select(lookup_key([F.col("area_id")]).alias("_rk"), "found")
    tract_id = F.col("agreement_tract_id")
    tracts = t["agreement_tract"].select(tract_id.alias("record_id"), probe_key([F.col("area_id")], tract_id).alias("_lk"))
    joined = tracts.join(areas, F.col("_lk") == F.col("_rk"), "left")
    missing = F.get(F.array(*[F.lit(piece) for piece in CHAIN]), F.coalesce("found", F.lit(0)))
    judged = joined.select("record_id", missing.alias("missing"))
    return judged.withColumn("status", F.when(F.col("missing").isNull(), PASS).otherwise(FAIL))


def tract_setup_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The first piece of setup that each agreement tract lacks."""
    names = ("agreement_tract", "area", "area_team", "area_hierarchy", "area_geo_basin", "area_geo_basin_formation")
    return first_missing_setup(setup_tables(spark, folder, names))
