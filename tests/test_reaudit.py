"""A re-audit of changed records gives the log of a full run, and leaves unaffected verdicts alone."""

import pytest
from pyspark.sql import functions as F

from stagecheck.plans.land.localities import LOCALITIES
from stagecheck.plans.land.pack import LAND_PACK
from stagecheck.plans.land.queries import land_tables
from stagecheck.plans.reaudit import changed_rows, reaudit
from stagecheck.plans.suite import audit_log
from stagecheck.sources.storage import stored


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return {name: df.cache() for name, df in land_tables(spark, str(data_dir / "sf0.001")).items()}


@pytest.fixture(scope="module")
def log(tables):
    return stored(audit_log(tables, LAND_PACK), "whole-log")


def altered(df, column, every=11):
    """Deletes some rows, repeats some, and gives others the column's value of a fixed row or NULL."""
    first, kind = df.columns[0], df.schema[column].dataType
    pick = F.pmod(F.xxhash64(*df.columns), F.lit(every))
    other = df.where(F.col(column).isNotNull()).select(column).first()[0]
    changed = F.when(pick == 1, F.lit(other).cast(kind)).when(pick != 2, F.col(column))
    return df.where(pick != 0).withColumn(column, changed if column != first else F.col(column)).union(df.where(pick == 3))


CHANGES = {
    "agreement": "agreement_class_code", "agreement_tract": "sec", "tract_doi": "agreement_tract_doi_interest_type_code",
    "provision": "provision_amount", "payee": "owner_number", "owner_master": "owner_number", "acctg_owner": "owner_name",
    "asset": "asset_number", "acctg_well": "wi", "asset_interest": "wi", "cross_reference": "child_tract_id", "land_grid": "sec",
}


def same_rows(got, expected):
    """Both have the same rows, each as often."""
    left = got.withColumn("_n", F.lit(1)).union(expected.withColumn("_n", F.lit(-1))).groupBy(*expected.columns).agg(F.sum("_n").alias("n"))
    return left.where("n != 0").collect() == []


@pytest.mark.parametrize("names", [["agreement", "land_grid", "payee", "acctg_well"], ["agreement_tract", "owner_master", "cross_reference"], ["tract_doi", "provision", "acctg_owner", "asset", "asset_interest"]])
def test_log_equals_a_full_run(tables, log, names):
    """Corrections in either direction: repeated ids are among the rows of one load."""
    before = tables | {name: stored(altered(tables[name], CHANGES[name]), "altered") for name in names}
    earlier = stored(audit_log(before, LAND_PACK), "earlier-log")
    got = stored(reaudit(LAND_PACK, before, tables, earlier, LOCALITIES), "re-audit")
    assert same_rows(got.drop("carried"), log)
    by_check = {r.check_id: r for r in got.groupBy("check_id").agg(F.count_if("carried").alias("carried"), F.count_if(~F.col("carried")).alias("again")).collect()}
    for check in LAND_PACK:
        row = by_check[check.check_id]
        if not set(check.reads) & set(names):
            assert row.again == 0
        elif row.carried + row.again > 1:
            assert row.carried and row.again, check.check_id


def test_an_unchanged_load_is_not_judged_again(tables, log):
    shuffled = {name: df.repartition(3) for name, df in tables.items()}
    got = reaudit(LAND_PACK, tables, shuffled, log, LOCALITIES)
    assert got.where(~F.col("carried")).isEmpty() and same_rows(got.drop("carried"), log)


def test_an_extract_that_arrives_later_brings_its_check(tables, log):
    before = tables | {"acctg_owner": tables["acctg_owner"].limit(0)}
    pack = LAND_PACK.subset(["owner_feed_populated", "owner_reconciliation"])
    got = reaudit(pack, before, tables, stored(audit_log(before, pack), "earlier-log"), LOCALITIES)
    assert same_rows(got.drop("carried"), log.where(F.col("check_id").isin(list(pack.ids))))


def test_changed_rows(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (3, None)], "id int, v string")
    after = spark.createDataFrame([("a", 1), ("c", 2), (None, 3)], "v string, id int")
    assert sorted(changed_rows(before, after).collect(), key=str) == [(2, "b"), (2, "c"), (3, None), (3, None), (3, None)]
    assert changed_rows(before, before.orderBy(F.desc("id"))) is None
