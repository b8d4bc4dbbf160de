"""Declared schemas, checked reads, and the column profile."""

from __future__ import annotations

from decimal import Decimal

import pytest
from planning import plan_text
from pyspark.sql.types import LongType, StructField, StructType

from stagecheck.operators.profile import profile_table
from stagecheck.sources.reader import SchemaMismatch, read_tables
from stagecheck.sources.schemas import LAND_SCHEMAS


def test_reading_the_land_tables_projects_declared_columns(spark, data_dir):
    tables = read_tables(spark, str(data_dir / "sf0.001"))
    assert set(tables) == set(LAND_SCHEMAS)
    for name, df in tables.items():
        assert df.columns == LAND_SCHEMAS[name].fieldNames()


def test_a_missing_column_or_wrong_type_names_the_table(spark, scratch):
    bad = spark.createDataFrame([(1, "x")], "agreement_id int, agreement_name string")
    bad.write.parquet(f"{scratch}/agreement.parquet")
    with pytest.raises(SchemaMismatch) as err:
        read_tables(spark, scratch, ["agreement"])
    text = str(err.value)
    assert "agreement: column agreement_id is int, declared bigint" in text
    assert "agreement: missing column agreement_class_code" in text


def test_profile_counts_are_exact_and_estimates_close(spark):
    rows = [(i, f"v{i % 300}" if i % 7 else None, Decimal(i % 50) / 4, "A " if i % 2 else "A") for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, s string, d decimal(18,4), t string")
    got = {r["column_name"]: r for r in profile_table("t", df).collect()}
    assert all(r["rows"] == 6000 for r in got.values())
    assert got["s"]["nulls"] == sum(1 for i in range(6000) if i % 7 == 0)
    exact = {"id": 6000, "s": 300, "d": 50, "t": 2}
    for column, n in exact.items():
        assert abs(got[column]["distinct_estimate"] - n) <= 0.05 * n


def test_profile_of_an_empty_table_lists_every_column(spark):
    empty = spark.createDataFrame([], "a long, b string")
    got = [(r["column_name"], r["rows"], r["nulls"]) for r in profile_table("e", empty).orderBy("column_name").collect()]
    assert got == [("a", 0, 0), ("b", 0, 0)]


@pytest.mark.parametrize("limit, kept", [("10MB", str(1 << 20)), ("256k", "256k"), ("-1", "-1")])
def test_tables_of_a_few_megabytes_are_not_sent_to_every_executor(spark, scratch, limit, kept):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    schema = StructType([StructField("id", LongType())])
    for name in ("one", "two"):
        spark.range(1_000_000).write.parquet(f"{scratch}/{name}.parquet")
    try:
        spark.conf.set(key, limit)
        t = read_tables(spark, scratch, schemas={"one": schema, "two": schema})
        assert "BroadcastHashJoin" not in plan_text(t["one"].join(t["two"], "id"))
        assert spark.conf.get(key) == kept
    finally:
        spark.conf.set(key, before)


def test_staging_files_are_dealt_out_in_small_portions(spark, data_dir):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for given, after in (("128MB", str(16 << 20)), ("1m", "1m")):
            spark.conf.set(key, given)
            read_tables(spark, str(data_dir / "sf0.001"), ["asset"])
            assert spark.conf.get(key) == after
    finally:
        spark.conf.set(key, before)
