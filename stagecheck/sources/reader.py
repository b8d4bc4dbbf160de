"""Loading staging tables by logical name, checked against declared schemas.

A table is found as ``<folder>/<name>.parquet`` (a file or a folder of part
files) or, with ``fmt``, any format ``DataFrameReader`` supports. The stored
schema is compared with the declaration before any data is read, and loading
stops with one error naming every table that lacks a declared column or has
it with another type. Extra stored columns are allowed and pruned, since the
audit projects only the declared ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from stagecheck.sources.schemas import LAND_SCHEMAS


class SchemaMismatch(ValueError):
    """A staging table lacks a declared column or stores it with another type."""


def _same_type(stored, declared) -> bool:
    if stored == declared:
        return True
    # A timestamp written without a time zone reads as either type, depending on the writer.
    stamps = (TimestampType, TimestampNTZType)
    return isinstance(stored, stamps) and isinstance(declared, stamps)


def schema_problems(name: str, stored: StructType, declared: StructType) -> list[str]:
    """Human-readable differences of a stored schema from its declaration."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{name}: missing column {field.name} {field.dataType.simpleString()}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(
                f"{name}: column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def conform(name: str, df: DataFrame, declared: StructType) -> DataFrame:
    """Check a DataFrame against its declaration and project the declared columns."""
    problems = schema_problems(name, df.schema, declared)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[df[f.name] for f in declared.fields])


# Opening a table lists its files and reads a footer on the driver, waiting on
# storage; this many tables are opened at a time.
OPEN_THREADS = 8


# Staging columns repeat few values, so a table takes up many times its files' size
# once it is in memory. Spark goes by the files when it picks a join's side to
# collect on the driver and send to every executor.
BROADCAST_BYTES = 1 << 20
# For the same reason a task reads less of a file than Spark's 128 MB, of which an audit makes several log rows per record.
PORTION_BYTES = 16 << 20


def at_most(spark: SparkSession, key: str, most: int) -> None:
    """From now on a setting in bytes is ``most``; a lower one that is set stays."""
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", spark.conf.get(key).strip().lower()).groups()
    if int(number) * 1024 ** " kmgtp".index(unit or " ") > most:
        spark.conf.set(key, str(most))


def small_portions(spark: SparkSession) -> None:
    """From now on broadcast whole tables only if their files are tiny, and deal files out in small portions."""
    at_most(spark, "spark.sql.autoBroadcastJoinThreshold", BROADCAST_BYTES)
    at_most(spark, "spark.sql.files.maxPartitionBytes", PORTION_BYTES)


def _open_tables(
    spark: SparkSession, folder: str, names: list[str], fmt: str, missing_ok: bool
) -> dict[str, DataFrame | None]:
    """Open the named tables concurrently; a missing one is None when ``missing_ok``."""

    def open_one(name: str) -> DataFrame | None:
        try:
            return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")
        except AnalysisException as e:
            if missing_ok and e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    if not names:
        return {}
    small_portions(spark)
    with ThreadPoolExecutor(max_workers=min(OPEN_THREADS, len(names))) as pool:
        return dict(zip(names, pool.map(open_one, names)))


def _declared_frames(opened: Mapping[str, DataFrame], schemas: Mapping[str, StructType]) -> dict[str, DataFrame]:
    """Project each table on its declared columns; one error naming every mismatch."""
    frames: dict[str, DataFrame] = {}
    problems: list[str] = []
    for name, df in opened.items():
        declared = schemas[name]
        issues = schema_problems(name, df.schema, declared)
        if issues:
            problems += issues
            continue
        frames[name] = df.select(*[df[f.name] for f in declared.fields])
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return frames


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] | None = None,
    schemas: Mapping[str, StructType] = LAND_SCHEMAS,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the named tables (all declared ones by default) from ``folder``."""
    wanted = list(names) if names is not None else list(schemas)
    return _declared_frames(_open_tables(spark, folder, wanted, fmt, missing_ok=False), schemas)


def read_present_tables(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, StructType],
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read those of the declared tables that exist in ``folder``, checked like ``read_tables``.

    A table that is not there is left out; one that is there but does not
    match its declaration stops the read, as in ``read_tables``. Finding out
    costs one listing of the path per table, no data.
    """
    opened = _open_tables(spark, folder, list(schemas), fmt, missing_ok=True)
    return _declared_frames({n: df for n, df in opened.items() if df is not None}, schemas)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one file-backed table by name without a declared schema."""
    return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")
