"""Table-agnostic check operators: row verdicts, table checks, reconciliation, links, profiles."""

from stagecheck.operators import links, profile, reconcile, row, table

__all__ = ["links", "profile", "reconcile", "row", "table"]
