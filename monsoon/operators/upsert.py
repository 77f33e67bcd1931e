"""Keeping ``final_features`` current by merging delivery batches by order id.

Versions. Each order id keeps one version: the row with the greatest
``deliveredAt`` (NULL lowest), then the greatest ``orderStatus`` (binary order,
NULL lowest), then the remaining columns, so the choice never depends on
arrival order and identical repeats count once. The choice is one ``max`` over
a struct per id, an ordinary aggregate that Spark partially computes in each
task, so an id repeated many times never gathers in one place.

Layout. The stored table is partitioned by local order date. A merge rewrites
only the dates it touches: the dates of the batch's orders and the dates where
those ids are stored now (found from a scan of two columns, ``id`` and
``createdAt``, so a version that moved to another day leaves its old day). The
rewritten dates go to a new folder ``data/v=<n>/``; untouched dates stay where
they are. A small manifest per merge (``_manifests/<n>.json``) lists, for every
date, the folder holding it, and readers read the newest manifest. The
manifest is written only after Spark has committed the data, so a failed merge
leaves the previous manifest, and table, in place. Re-merging a batch finds
every version already stored and rewrites the same rows.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.operators.clean import ORDER_COLUMNS, clean_orders
from monsoon.operators.features import final_features

VERSION_ORDER = ("deliveredAt", "orderStatus") + tuple(
    c for c in ORDER_COLUMNS if c not in ("id", "deliveredAt", "orderStatus")
)

PARTITION = "order_date"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _best_version(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER + extra])).alias("v")
    return rows.groupBy("id").agg(best).select("id", *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER + extra])


def kept_versions(deliveries: DataFrame) -> DataFrame:
    """One raw delivery row per id: the version the table keeps."""
    return _best_version(deliveries).select(*ORDER_COLUMNS)


def _partition_value(c) -> "F.Column":
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(NULL_PARTITION))


class PartitionedSnapshotTable:
    """A date-partitioned Parquet table whose current state is named by a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # Manifests.

    def _manifest_dir(self):
        return self._path(os.path.join(self.root, "_manifests"))

    def latest_version(self) -> int | None:
        d = self._manifest_dir()
        if not self._fs.exists(d):
            return None
        versions = [
            int(s.getPath().getName()[:-5])
            for s in self._fs.listStatus(d)
            if s.getPath().getName().endswith(".json") and s.getPath().getName()[:-5].isdigit()
        ]
        return max(versions) if versions else None

    def manifest(self, version: int | None = None) -> dict[str, int]:
        version = self.latest_version() if version is None else version
        if version is None:
            return {}
        stream = self._fs.open(self._path(os.path.join(self.root, "_manifests", f"{version:06d}.json")))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)["partitions"]

    def _write_manifest(self, version: int, partitions: dict[str, int]) -> None:
        final = self._path(os.path.join(self.root, "_manifests", f"{version:06d}.json"))
        tmp = self._path(os.path.join(self.root, "_manifests", f".{version:06d}-{uuid.uuid4().hex}.json.tmp"))
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps({"version": version, "partitions": partitions}, sort_keys=True), "utf-8"))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not publish manifest {final}")

    # Data.

    def _data_path(self, version: int, partition: str | None = None) -> str:
        base = os.path.join(self.root, "data", f"v={version:06d}")
        return base if partition is None else os.path.join(base, f"{PARTITION}={partition}")

    def read(self, partitions: list[str] | None = None) -> DataFrame | None:
        """The current table, or only the given date partitions of it."""
        current = self.manifest()
        if not current:
            return None
        wanted = current if partitions is None else {p: current[p] for p in partitions if p in current}
        paths = [self._data_path(v, p) for p, v in sorted(wanted.items())]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def _written_partitions(self, version: int) -> list[str]:
        folder = self._path(self._data_path(version))
        prefix = f"{PARTITION}="
        return [
            s.getPath().getName()[len(prefix):]
            for s in self._fs.listStatus(folder)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)
        ]

    def commit(self, rows: DataFrame, touched: set[str]) -> int:
        """Write ``rows`` (which replace the ``touched`` dates) and publish a new manifest."""
        previous = self.latest_version()
        version = (previous or 0) + 1
        while self._fs.exists(self._path(self._data_path(version))):
            version += 1
        # Rebalance on the date: adaptive execution writes about one file per
        # date and splits a date that holds a large share of the rows.
        rows.withColumn(PARTITION, _partition_value(F.col("createdAt"))).hint("rebalance", PARTITION).write.partitionBy(
            PARTITION
        ).parquet(self._data_path(version))
        partitions = {p: v for p, v in self.manifest(previous).items() if p not in touched}
        partitions.update({p: version for p in self._written_partitions(version)})
        self._write_manifest(version, partitions)
        return version


def merge_batch(
    table: PartitionedSnapshotTable, batch: DataFrame, weather: DataFrame, flood: DataFrame, market: DataFrame
) -> int:
    """Merge raw delivery rows ``batch`` into ``table`` by id; returns the new version."""
    incoming = clean_orders(kept_versions(batch)).persist()
    new_dates = {r[0] for r in incoming.select(_partition_value(F.col("createdAt"))).distinct().collect()}
    stored = table.read()
    if stored is None:
        version = table.commit(final_features(incoming, weather, flood, market), new_dates)
        incoming.unpersist()
        return version
    ids = incoming.select("id").distinct()
    old_dates = {
        r[0]
        for r in stored.select("id", _partition_value(F.col("createdAt")).alias("p"))
        .join(ids, "id", "left_semi")
        .select("p")
        .distinct()
        .collect()
    }
    touched = new_dates | old_dates
    current = table.read(sorted(touched))
    if current is None:
        merged = final_features(incoming, weather, flood, market)
    else:
        stored_versions = current.select(*ORDER_COLUMNS, "hour_timestamp").distinct().withColumn("_src", F.lit(1))
        candidates = stored_versions.unionByName(incoming.withColumn("_src", F.lit(0)))
        winners = _best_version(candidates, extra=("hour_timestamp", "_src"))
        # Ids of the touched dates whose stored version still wins keep their rows as stored.
        carried = current.join(winners.filter(F.col("_src") == 1).select("id"), "id", "left_semi").select(
            *current.columns
        )
        fresh = winners.filter(F.col("_src") == 0).select(*ORDER_COLUMNS, "hour_timestamp")
        merged = carried.unionByName(final_features(fresh, weather, flood, market).select(*current.columns))
    version = table.commit(merged, touched)
    incoming.unpersist()
    return version
