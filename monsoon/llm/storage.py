"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from monsoon.config import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back, so that lost executors cost no recomputation."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, column: str) -> DataFrame:
    """Like ``saved``, in buckets of ``column``, so that a join on it moves only the other side."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    table = f"{name}_{os.path.basename(path)}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("compression", "zstd").option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)


def share_package(spark: SparkSession) -> None:
    """Let Python workers on the driver's machine import this package from where the driver has it.

    A cluster gets the package with the job (``--py-files``) or has it installed.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
