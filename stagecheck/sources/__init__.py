"""Staging-table sources: declared schemas and checked readers."""

from stagecheck.sources.reader import (
    SchemaMismatch,
    conform,
    read_present_tables,
    read_table,
    read_tables,
    schema_problems,
)
from stagecheck.sources.schemas import FEEDS, LAND_SCHEMAS, SETUP_SCHEMAS

__all__ = [
    "FEEDS",
    "LAND_SCHEMAS",
    "SETUP_SCHEMAS",
    "SchemaMismatch",
    "conform",
    "read_present_tables",
    "read_table",
    "read_tables",
    "schema_problems",
]
