"""Order intake: files dropped in a folder, and the order topic, into typed tables.

File intake. Spark's file source lists the folder, takes each new file once
and records it in the checkpoint, so a restart never takes a file twice, and
it never deletes, moves or rewrites a source file. Only ``order_*.json``
names are taken (temporary ``.tmp`` and hidden ``.swp`` files are not).

Topic intake. ``ingest_order_topic`` appends the earliest message of each order id
and sets malformed messages aside in a quarantine table. A message that arrives
late but is earlier than the stored one is appended, too; ``stored_orders`` reads
one row per id, so the result doesn't depend on how the topic is cut into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions import jsontext
from monsoon.functions import timeparse as tp
from monsoon.sources.topics import MAX_FILE_AGE
from monsoon.streaming.decode import ORDER_FIELDS, decode_orders

ORDER_FILE_NAME = r"^order_[^/]*\.json$"

ORDER_EVENT_COLUMNS = (
    "order_id", "createdAt", "distance_km", "traffic_congestion_index", "weight",
    "sender_lat", "sender_lng", "receiver_lat", "receiver_lng", "serviceType",
)


def order_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New ``order_*.json`` files of ``folder`` and its subfolders as a stream of
    (file_path, modified_at, content)."""
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", "order_*.json")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .load(folder)
    )
    return files.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("content"),
    )


def parse_order_files(files: DataFrame) -> DataFrame:
    """One order event per taken file with one complete JSON object as content.

    A missing id becomes ``F-`` plus the md5 of the path; a missing or
    unreadable creation time becomes the file's modification time; missing
    distance and congestion become 0.0; other fields are copied as supplied.
    """
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    taken = files.filter(name.rlike(ORDER_FILE_NAME) & jsontext.is_json_object("content"))
    d = jsontext.decode_object("content", ORDER_FIELDS)
    df = taken.select("file_path", "modified_at", d.alias("d"))
    return df.select(
        F.coalesce(F.col("d.order_id"), F.concat(F.lit("F-"), F.md5("file_path"))).alias("order_id"),
        F.coalesce(tp.parse_iso_utc(F.col("d.createdAt")), F.col("modified_at")).alias("createdAt"),
        F.coalesce(F.col("d.distance_km"), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.col("d.traffic_congestion_index"), F.lit(0.0)).alias("traffic_congestion_index"),
        F.col("d.weight").alias("weight"),
        F.col("d.sender_lat").alias("sender_lat"),
        F.col("d.sender_lng").alias("sender_lng"),
        F.col("d.receiver_lat").alias("receiver_lat"),
        F.col("d.receiver_lng").alias("receiver_lng"),
        F.col("d.serviceType").alias("serviceType"),
        "file_path",
    )


def order_event_value(orders: DataFrame) -> DataFrame:
    """Add the JSON ``value`` an order event is published with (ISO UTC time)."""
    created = F.date_format("createdAt", "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    fields = [created.alias("createdAt") if c == "createdAt" else F.col(c) for c in ORDER_EVENT_COLUMNS]
    return orders.withColumn("value", F.to_json(F.struct(*fields)))


def _earliest_per_order(decoded: DataFrame) -> DataFrame:
    """One row per order id: its message with the smallest (kafka_timestamp, message_id).

    ``min`` over a struct is an ordinary aggregate, partially computed in each
    task, so an id repeated many times never gathers in one place.
    """
    fields = [F.col(c) for c in ORDER_EVENT_COLUMNS if c != "order_id"]
    first = F.min(F.struct("kafka_timestamp", "message_id", *fields)).alias("m")
    picked = decoded.groupBy("order_id").agg(first)
    return picked.select(
        "order_id",
        tp.parse_iso_utc(F.col("m.createdAt")).alias("createdAt"),
        *[F.col(f"m.{c}").alias(c) for c in ORDER_EVENT_COLUMNS if c not in ("order_id", "createdAt")],
        F.col("m.message_id").alias("message_id"),
        F.col("m.kafka_timestamp").alias("kafka_timestamp"),
    )


def stored_orders(spark: SparkSession, path: str) -> DataFrame:
    """The stored orders, one row per id: its earliest message."""
    stored = spark.read.parquet(path).drop("order_date")
    rest = [c for c in stored.columns if c not in ("order_id", "kafka_timestamp", "message_id")]
    first = stored.groupBy("order_id").agg(F.min(F.struct("kafka_timestamp", "message_id", *rest)).alias("m"))
    return first.select("order_id", *[F.col(f"m.{c}").alias(c) for c in stored.columns if c not in ("order_id", "kafka_timestamp")])


def _batch_writer(orders_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        text = jsontext.utf8("value")
        usable = jsontext.is_json_object(text) & jsontext.decode_object(text, ORDER_FIELDS)["order_id"].isNotNull()
        bad = batch.filter(~usable).select(
            "message_id",
            "kafka_timestamp",
            F.col("value").cast("string").alias("value"),
            F.to_date("kafka_timestamp").alias("arrival_date"),
        )
        fresh = _earliest_per_order(decode_orders(batch.filter(usable))).withColumn("order_date", F.to_date("createdAt"))
        # A replayed batch finds its messages and orders already stored. An order may
        # come back with another creation time, so all dates count.
        seen = stored_columns(spark, quarantine_path, "message_id")
        new = bad if seen is None else bad.join(seen, "message_id", "left_anti")
        new.write.mode("append").partitionBy("arrival_date").parquet(quarantine_path)
        seen = stored_columns(spark, orders_path, "order_id", "kafka_timestamp", "message_id")
        if seen is not None:
            order = F.struct("kafka_timestamp", "message_id")
            seen = seen.groupBy("order_id").agg(F.min(order).alias("stored"))
            fresh = fresh.join(seen, "order_id", "left").where(F.col("stored").isNull() | (order < F.col("stored"))).drop("stored")
        fresh.write.mode("append").partitionBy("order_date").parquet(orders_path)

    return write


def stored_columns(spark: SparkSession, path: str, *columns: str) -> DataFrame | None:
    """The given columns of the table at ``path``, or None before its first batch."""
    try:
        return spark.read.parquet(path).select(*columns)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def ingest_order_topic(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the topic intake: decoded orders to ``<out_dir>/orders`` (partitioned
    by order date), malformed messages to ``<out_dir>/quarantine``.

    Each micro-batch keeps the earliest message per id and appends it if none as
    early is stored, so a replayed batch after a restart writes nothing twice.
    The check reads the stored ids and times alone. Returns the started query.
    """
    writer = records.writeStream.foreachBatch(
        _batch_writer(os.path.join(out_dir, "orders"), os.path.join(out_dir, "quarantine"))
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
