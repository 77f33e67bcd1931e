"""Delivery times of live orders, as usual and adapted to the floods of their hour.

Order files become messages of the order topic, and only the topic is scored, so
an order from a file counts once. Every micro-batch reads the newest flood layer
and the newest set of models; nothing is trained here.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon import config
from monsoon.functions import labels as L
from monsoon.functions import timeparse as tp
from monsoon.operators import eta
from monsoon.sources.topics import ORDER_TOPIC
from monsoon.streaming.decode import order_rows
from monsoon.streaming.ingest import stored_columns

ADAPTED_COLUMNS = ("order_id", "distance", "original_eta", "weather_adaptive_eta", "current_context")


def adaptive_etas(orders: DataFrame, flood_hourly: DataFrame, terms: dict, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Both delivery times (minutes) of decoded express orders, with their JSON ``value``.

    ``original_eta`` is the normal model's, without floods. In an hour with measured
    flood depth, ``weather_adaptive_eta`` comes from the flood model with that
    hour's severity. A segment without a model gives NULL. Orders without id,
    time, distance or congestion are left out; ``message_id`` is kept.
    """
    known = L.is_express()
    for c in ("order_id", "event_time", "distance_km", "traffic_congestion_index"):
        known = known & F.col(c).isNotNull()
    local = tp.to_local("event_time", tz)
    hours = flood_hourly.where(F.col("hour_timestamp").isNotNull()).select("hour_timestamp", "flood_avg_depth_cm", F.col("flood_avg_severity").alias("severity"))
    rows = orders.where(known).withColumn("hour_timestamp", tp.hour_key(local)).join(hours, "hour_timestamp", "left")
    rows = rows.select(
        "message_id", "order_id", "serviceType", F.col("distance_km").alias("distance"), "severity",
        L.training_context().alias("current_context"),
        F.col("distance_km").alias("shipping_km"),
        (F.col("traffic_congestion_index") * F.col("traffic_congestion_index")).alias("traffic_penalty"),
        L.peak_hour_flag(F.hour("hour_timestamp")).alias("is_peak_hour"),
        F.lit(0.0).alias("flood_severity"),
        F.lit(0).alias("flood_peak_interaction"),
    )
    service, flooded = F.col("serviceType"), F.col("current_context") == "flood_only"
    rows = rows.withColumn("original_eta", eta.score_column(terms, service, F.lit("normal")))
    rows = rows.withColumns({"flood_severity": F.coalesce("severity", F.lit(0.0)), "flood_peak_interaction": F.col("is_peak_hour")})
    adapted = F.when(flooded, eta.score_column(terms, service, F.lit("flood_only"))).otherwise(F.col("original_eta"))
    rows = rows.withColumn("weather_adaptive_eta", adapted).select("message_id", *ADAPTED_COLUMNS)
    return rows.withColumn("value", F.to_json(F.struct(*ADAPTED_COLUMNS), {"ignoreNullFields": "false"}))


def topic_records(events: DataFrame) -> DataFrame:
    """Order events from files as records of the order topic, for a topic kept in a folder.

    Their message numbers are negative and follow from the file's path.
    """
    number = -F.shiftrightunsigned(F.xxhash64("file_path"), 1) - 1
    return events.select(
        number.alias("message_id"), F.lit(ORDER_TOPIC).alias("topic"), F.lit(-1).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
        F.current_timestamp().alias("kafka_timestamp"), F.col("value").cast("binary").alias("value"),
    )


def start_adaptive_scoring(
    records: DataFrame,
    flood_hourly: Callable[[], DataFrame],
    model_root: str,
    checkpoint: str,
    output_folder: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    available_now: bool = False,
):
    """Score a stream of order records and append one JSON record per order to a folder or topic.

    In the folder, each micro-batch has its own partition; one that is repeated
    after a failure adds only the messages that it lacks. Kafka's sink may repeat
    the records of such a batch.
    """
    spark = records.sparkSession
    if not eta.load_terms(model_root, eta.SEGMENTS, spark=spark):
        raise LookupError(f"no trained models in {model_root}")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = adaptive_etas(order_rows(batch), flood_hourly(), eta.load_terms(model_root, eta.SEGMENTS, spark=session))
        if bootstrap_servers:
            found.select("value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
            return
        seen = stored_columns(session, output_folder, "message_id", "batch")
        if seen is not None:
            found = found.join(seen.where(F.col("batch") == batch_id).select("message_id"), "message_id", "left_anti")
        found.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(output_folder)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(checkpoint, "adaptive"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stored_etas(spark: SparkSession, output_folder: str) -> DataFrame:
    """The scored orders so far."""
    return spark.read.parquet(output_folder).select(*ADAPTED_COLUMNS)
