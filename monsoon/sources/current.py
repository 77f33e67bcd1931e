"""Which run holds the current version of each stored layer.

Every run writes its layers to folders of its own. Publishing a layer, the last
step of a job, appends one row with its path to a small table, so a run that
fails leaves the layer before it current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.config import shared_dir


def _published(spark: SparkSession) -> str:
    # The setting itself, not the folder that each session makes inside it.
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return os.path.join(root, "monsoon", "current_layers")


def publish(spark: SparkSession, layer: str, path: str) -> None:
    """Make the table at ``path`` the current version of ``layer``."""
    publish_run(spark, {layer: path})


def publish_run(spark: SparkSession, paths: dict[str, str]) -> None:
    """Make the tables of a finished run current, all at once: they are named in one new file."""
    rows = spark.createDataFrame(list(paths.items()), "layer string, path string").withColumn("published_at", F.current_timestamp())
    rows.coalesce(1).write.mode("append").parquet(_published(spark))


def current_layer(spark: SparkSession, layer: str) -> DataFrame:
    """The newest published version of ``layer``; an error if no run has published one."""
    versions = spark.read.schema("layer string, path string, published_at timestamp").parquet(_published(spark))
    newest = versions.where(F.col("layer") == layer).orderBy(F.desc("published_at"), "path").first()
    if newest is None:
        raise LookupError(f"no run has published the layer {layer!r}")
    return spark.read.parquet(newest.path)
