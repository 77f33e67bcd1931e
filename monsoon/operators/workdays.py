"""What drivers earn per minute that they are actually on the road, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000
_MINUTE = 60_000_000


def road_orders(orders: DataFrame, max_minutes: int = 1440) -> DataFrame:
    """Orders with the time a driver spent on them: ``shipper``, ``hour_timestamp``, ``start`` and ``end`` in microseconds.

    An id counts with its latest delivery; rows of it that differ in creation time
    or driver are orders of their own. Orders without a driver or a delivery, and
    those that took no time or more than ``max_minutes``, are left out. The join
    is on the delivery time, too, so an id with very many rows is spread out.
    """
    latest = orders.groupBy("id").agg(F.max("deliveredAt").alias("deliveredAt"))
    start, end = F.unix_micros("createdAt"), F.unix_micros("deliveredAt")
    return (
        orders.select("id", "createdAt", "deliveredAt", "shipper", "hour_timestamp")
        .join(latest, ["id", "deliveredAt"], "left_semi")
        .where(F.col("shipper").isNotNull() & (end > start) & (end - start <= max_minutes * _MINUTE))
        .distinct()
        .select("shipper", "hour_timestamp", start.alias("start"), end.alias("end"))
    )


def busy_hours(road: DataFrame) -> DataFrame:
    """Microseconds of each local hour in which a driver had at least one order: ``shipper``, ``hour`` and ``busy``.

    Orders are cut at full hours first, so a driver with very many orders is handled
    hour by hour, with one row per starting time.
    """
    floor = lambda c: c - F.pmod(c, F.lit(_HOUR))
    hours = F.sequence(floor(F.col("start")), floor(F.col("end") - 1), F.lit(_HOUR))
    pieces = road.select("shipper", "start", "end", F.explode(hours).alias("hour")).select(
        "shipper", "hour", F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + _HOUR).alias("end")
    )
    spans = pieces.groupBy("shipper", "hour", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("shipper", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.col("end") - F.greatest("start", F.max("end").over(earlier)), F.lit(0))
    return spans.select("shipper", "hour", added.alias("added")).groupBy("shipper", "hour").agg(F.sum("added").alias("busy"))


def driver_workdays(orders: DataFrame, flood_hourly: DataFrame, context: DataFrame) -> DataFrame:
    """Trips, time on the road and income per driver and local day.

    Minutes with several orders count once. A trip counts on the day of its
    delivery and earns the average fee of the hour in which it was ordered, or
    nothing where that is unknown.
    """
    road = road_orders(orders)
    flooded = flood_hourly.where("has_flood = 1").select(F.unix_micros("hour_timestamp").alias("hour"), F.lit(1).alias("flooded"))
    time = busy_hours(road).join(flooded, "hour", "left").select(
        "shipper",
        F.to_date(F.timestamp_micros("hour")).alias("work_date"),
        F.col("busy"),
        F.when(F.col("flooded") == 1, F.col("busy")).otherwise(0).alias("flooded_busy"),
        F.lit(0).cast("long").alias("trips"),
        F.lit(0.0).alias("income"),
    )
    day = F.to_date(F.timestamp_micros("end")).alias("work_date")
    none = F.lit(0).cast("long")
    trips = (
        road.groupBy("shipper", day, "hour_timestamp")
        .agg(F.count("*").alias("trips"))
        .join(context.select("hour_timestamp", "delivery_fee_avg_vnd"), "hour_timestamp", "left")
        .select("shipper", "work_date", none.alias("busy"), none.alias("flooded_busy"), "trips", F.coalesce(F.col("trips") * F.col("delivery_fee_avg_vnd"), F.lit(0.0)).alias("income"))
    )
    days = time.unionByName(trips).groupBy("shipper", "work_date").agg(*[F.sum(c).alias(c) for c in ("busy", "flooded_busy", "trips", "income")])
    return days.select(
        "shipper",
        "work_date",
        "trips",
        (F.col("busy") / _MINUTE).alias("busy_min"),
        (F.col("flooded_busy") / _MINUTE).alias("flooded_busy_min"),
        F.col("income").alias("income_vnd"),
        F.when(F.col("busy") > 0, F.col("income") / (F.col("busy") / _MINUTE)).alias("income_per_busy_min"),
    )
