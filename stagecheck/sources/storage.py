"""Where a job keeps data between its steps: the session's shared checkpoint folder.

A cluster's executors and its driver share no local disk, so every file one
step leaves for another goes to the folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, shared by every executor.

    On a cluster it must be set (``spark.checkpoint.dir``). Only a local-mode
    session without it, where driver and executors share one machine, gets a
    new temporary folder, which is then also set for ``checkpoint()``.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="stagecheck-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/stagecheck/{name}/{uuid.uuid4().hex}"


OPEN_FILES = 64


def write_split(df: DataFrame, folder: str, by: Sequence[str]) -> None:
    """Add a table to ``folder``, split by columns of few values.

    A task keeps a file open for each value, up to ``OPEN_FILES``. By default Spark
    sorts all rows of a task by these columns instead, which takes memory for all of them.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, str(OPEN_FILES))
    try:
        df.write.mode("append").partitionBy(*by).parquet(folder)
    finally:
        conf.set(key, before)


def stored(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write a table to a fresh shared folder and read it back: later steps reuse it, lineage ends.

    Split ``by`` columns of few values, it is read in part by steps that need only some of them.
    """
    folder = shared_folder(df.sparkSession, name)
    if by:
        write_split(df, folder, by)
    else:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
