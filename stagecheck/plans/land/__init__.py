"""The land-records rule pack and its entry points."""

from stagecheck.plans.land.pack import LAND_PACK, build_pack

__all__ = ["LAND_PACK", "build_pack"]
