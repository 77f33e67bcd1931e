"""Delay alerts for express orders that are under way when heavy rain or a flood is reported.

Messages may arrive in any order and however late, so nothing hangs on a
watermark. What decides is kept in small tables: the orders by day, and per hour
and reason only the first and last report, which is enough to tell whether any
report falls into an order's time. Each micro-batch looks again at the orders that
its new orders and reports touch, and appends the alerts that aren't stored yet.
A batch that is repeated after a restart finds them stored and adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon import config
from monsoon.functions import labels as L
from monsoon.functions import timeparse as tp
from monsoon.operators.clean import clean_flood
from monsoon.streaming.decode import order_rows, weather_rows

_ORDERS = "order_id string, order_time timestamp, until timestamp, day date"
_REPORTS = "reason string, hour timestamp, first timestamp, last timestamp, day date"
_ALERTS = "order_id string, reason string, order_time timestamp, day date"


def order_and_report_events(order_records: DataFrame, weather_records: DataFrame, flood_reports: DataFrame) -> DataFrame:
    """Express orders with the time they are under way, and the times of heavy rain and floods (UTC).

    Works on streams and on finished tables. An order has no ``reason``.
    """
    until = None
    for service in config.EXPRESS_SERVICES:
        end = F.col("event_time") + F.expr(f"INTERVAL {int(service[:-1])} HOURS")
        until = F.when(F.col("serviceType") == service, end) if until is None else until.when(F.col("serviceType") == service, end)
    orders = order_rows(order_records).where(L.is_express() & F.col("order_id").isNotNull())
    orders = orders.select("order_id", F.col("event_time").alias("time"), until.alias("until"), F.lit(None).cast("string").alias("reason"))
    report = lambda rows, reason: rows.select(F.lit(None).cast("string").alias("order_id"), F.col("timestamp").alias("time"), F.lit(None).cast("timestamp").alias("until"), F.lit(reason).alias("reason"))
    rain = report(weather_rows(weather_records).where(F.col("prcp_mm") > config.RAIN_MM_THRESHOLD), "rain")
    flood = report(clean_flood(flood_reports, tz="UTC"), "flood")
    return orders.union(rain).union(flood).where(F.col("time").isNotNull())


def matching_alerts(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per order and reason with a report between ``order_time`` and ``until``, bounds included.

    An order spans several hours, so in its first hour the last report decides, in
    its last hour the first one, and in between any.
    """
    hours = reports.groupBy("reason", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    spans = F.explode(F.sequence(tp.hour_key("order_time"), tp.hour_key("until"), F.expr("INTERVAL 1 HOUR")))
    touched = orders.select("order_id", "order_time", "until", "day", spans.alias("hour")).join(hours, "hour")
    return touched.where("last >= order_time and first <= until").select("order_id", "reason", "order_time", "day").distinct()


def _alert_writer(out_dir: str):
    orders_path, reports_path, alerts_path = (os.path.join(out_dir, name) for name in ("orders", "reports", "alerts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.persist()
        orders = events.where("reason is null").select("order_id", F.col("time").alias("order_time"), "until", F.to_date("time").alias("day")).distinct()
        hour = tp.hour_key("time")
        reports = events.where("reason is not null").groupBy("reason", hour.alias("hour")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
        reports = reports.withColumn("day", F.to_date("hour"))
        orders.write.mode("append").partitionBy("day").parquet(orders_path)
        reports.write.mode("append").partitionBy("day").parquet(reports_path)

        # An order lasts into the next day at most, so new reports touch orders of their day and the one before.
        days = reports.select("day").union(reports.select(F.date_sub("day", 1))).distinct()
        stored = spark.read.schema(_ORDERS).parquet(orders_path)
        again = stored.join(F.broadcast(days), "day", "left_semi").select("order_id", "order_time", "until", "day")
        found = matching_alerts(orders.union(again).distinct(), spark.read.schema(_REPORTS).parquet(reports_path))
        sent = spark.read.schema(_ALERTS).parquet(alerts_path)
        found.join(sent, ["order_id", "reason", "order_time", "day"], "left_anti").write.mode("append").partitionBy("day").parquet(alerts_path)
        events.unpersist()

    return write


def start_delay_alerts(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False):
    """Append each alert once to ``<out_dir>/alerts``; ``events`` is a stream of ``order_and_report_events``."""
    spark = events.sparkSession
    for name, schema in (("orders", _ORDERS), ("reports", _REPORTS), ("alerts", _ALERTS)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("day").parquet(os.path.join(out_dir, name))
    writer = events.writeStream.foreachBatch(_alert_writer(out_dir)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stored_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far: ``order_id``, ``reason`` (``rain`` or ``flood``) and ``order_time``."""
    return spark.read.schema(_ALERTS).parquet(os.path.join(out_dir, "alerts")).drop("day")
