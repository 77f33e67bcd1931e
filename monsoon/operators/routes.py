"""Reports and tables that depend on where an order starts and ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions import labels as L
from monsoon.functions.geo import cell_at, cell_size, cells_within
from monsoon.functions.numeric import haversine_m, round_half_up


def points_near_floods(points: DataFrame, flood: DataFrame, metres: float) -> DataFrame:
    """The rows of ``points`` (``hour_timestamp``, ``lat``, ``lng``) with a report of their hour at most ``metres`` away.

    Each report is copied to the few map cells that its circle meets, and a point
    looks only into its own cell of its own hour. The semi-join ends at the first
    report in reach.
    """
    size = cell_size(metres)
    p = points.withColumn("cell", cell_at(F.col("lat"), F.col("lng"), size)).alias("p")
    spots = flood.select("hour_timestamp", "lat", "lng").distinct()
    s = spots.withColumn("cell", F.explode(cells_within(F.col("lat"), F.col("lng"), metres, size))).alias("s")
    near = haversine_m("p.lat", "p.lng", "s.lat", "s.lng") <= metres
    same = (F.col("p.hour_timestamp") == F.col("s.hour_timestamp")) & (F.col("p.cell") == F.col("s.cell"))
    return p.join(s, same & near, "left_semi").drop("cell")


def local_flood_lateness(features: DataFrame, flood: DataFrame, metres: float = 1000) -> DataFrame:
    """Lateness of express orders with a flood near one of their ends, elsewhere in the city, or nowhere.

    Only the different ends of an hour are searched; orders then look up their two
    ends by equality, so each order counts once however many reports are near.
    """
    orders = features.where(L.is_express())
    ends = [(f"{end}Lat", f"{end}Lng") for end in ("sender", "receiver")]
    points = [orders.where("has_flood = 1").select("hour_timestamp", F.col(lat).alias("lat"), F.col(lng).alias("lng")) for lat, lng in ends]
    near = points_near_floods(points[0].union(points[1]).distinct(), flood, metres)
    for lat, lng in ends:
        found = near.select("hour_timestamp", F.col("lat").alias(lat), F.col("lng").alias(lng), F.lit(True).alias(f"near_{lat}"))
        orders = orders.join(found, ["hour_timestamp", lat, lng], "left")
    where = F.when(F.col("near_senderLat") | F.col("near_receiverLat"), "near").when(F.col("has_flood") == 1, "elsewhere").otherwise("none")
    return orders.groupBy(where.alias("flood_proximity")).agg(
        F.count("*").alias("orders"),
        round_half_up(F.avg("delay_min"), 2).alias("avg_delay_min"),
        round_half_up(F.sum("is_late") * 100 / F.count("*"), 2).alias("late_rate_pct"),
    )


def _area(lat: str, lng: str) -> Column:
    """``lat,lng`` rounded down to two decimals, on the decimal value."""
    down = lambda c: (F.floor(F.col(c).cast("decimal(20,12)") * 100) / 100).cast("decimal(10,2)").cast("string")
    return F.concat_ws(",", down(lat), down(lng))


def route_features(features: DataFrame) -> DataFrame:
    """Travel time, distance and metres per minute per pair of city areas and weather-flood context.

    An area is a square of 0.01 degrees, named by its south-west corner. Only
    orders with a positive duration, a distance and both ends count.
    """
    known = F.col("shippingDistance").isNotNull() & (F.col("actual_duration_min") > 0)
    for c in ("senderLat", "senderLng", "receiverLat", "receiverLng"):
        known = known & F.col(c).isNotNull()
    keys = [_area("senderLat", "senderLng").alias("from_area"), _area("receiverLat", "receiverLng").alias("to_area")]
    return features.where(known).groupBy(*keys, L.spatial_context().alias("context_segment")).agg(
        F.count("*").alias("orders"),
        F.avg("actual_duration_min").alias("avg_duration_min"),
        F.avg("shippingDistance").alias("avg_distance_m"),
        F.avg(F.col("shippingDistance") / F.col("actual_duration_min")).alias("avg_efficiency"),
    )


def _shelf(from_area: Column, to_area: Column, shelves: int) -> Column:
    return F.pmod(F.xxhash64(from_area, to_area), F.lit(shelves)).cast("int")


def store_route_features(routes: DataFrame, path: str, shelves: int = 64) -> str:
    """Write ``routes`` so that one pair of areas lies in one folder, in sorted files.

    The folder number is a hash of the pair; ``shelves`` grows with the number of pairs.
    """
    placed = routes.withColumn("shelf", _shelf(F.col("from_area"), F.col("to_area"), shelves)).withColumn("shelves", F.lit(shelves))
    placed.repartition("shelf").sortWithinPartitions("shelf", "from_area", "to_area").write.partitionBy("shelves", "shelf").parquet(path)
    return path


def routes_between(spark: SparkSession, path: str, from_area: str, to_area: str) -> DataFrame:
    """The stored rows of one pair of areas; opens only the files of its folder."""
    stored = spark.read.parquet(path)
    shelves = stored.select("shelves").first()
    if shelves is None:
        return stored.drop("shelves", "shelf")
    shelf = spark.range(1).select(_shelf(F.lit(from_area), F.lit(to_area), shelves[0])).first()[0]
    wanted = (F.col("shelves") == shelves[0]) & (F.col("shelf") == shelf) & (F.col("from_area") == from_area) & (F.col("to_area") == to_area)
    return stored.where(wanted).drop("shelves", "shelf")
