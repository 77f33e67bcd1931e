"""Flood report roll-ups, rejects and hotspot tables.

All roll-ups are plain grouped aggregates; Spark computes them as a partial
(map-side) aggregate followed by a final one, so a hot hour or street never
moves more than one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from monsoon import config
from monsoon.functions.numeric import round_half_up
from monsoon.operators.clean import in_city, trusted_report

POINT_KEYS = ("hour_timestamp", "street", "district", "lat", "lng")


def flood_by_point_hour(flood: DataFrame) -> DataFrame:
    """One row per local hour and reporting point (NULL is a value of its own)."""
    return flood.groupBy(*POINT_KEYS).agg(
        F.avg("depth_cm").alias("flood_avg_depth_cm"),
        F.avg("severity_score").alias("flood_avg_severity"),
        F.avg("duration_min").alias("flood_avg_duration"),
        F.count("flood_id").alias("point_report_count"),
        F.lit(1).alias("has_flood"),
    )


def flood_by_hour(flood: DataFrame) -> DataFrame:
    """One city-wide row per local hour: the flood context joined to orders."""
    df = flood.groupBy("hour_timestamp").agg(
        F.avg("depth_cm").alias("flood_avg_depth_cm"),
        F.max("depth_cm").alias("flood_max_depth_cm"),
        F.avg("severity_score").alias("flood_avg_severity"),
        F.avg("rainfall_trigger_mm").alias("avg_rainfall_trigger_mm"),
        F.count("flood_id").alias("flood_point_count"),
    )
    return df.withColumn("has_flood", F.when(F.col("flood_point_count") > 0, 1).otherwise(0))


def flood_report_rejects(
    raw: DataFrame,
    bbox: tuple[float, float, float, float] = config.CITY_BBOX,
    sources: tuple[str, ...] = config.TRUSTED_SOURCES,
) -> DataFrame:
    """Reports that cleaning drops, with the first failing reason, counted per id."""
    reason = F.when(~in_city(bbox), "out_of_area").when(~trusted_report(sources), "untrusted")
    return (
        raw.select("flood_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("flood_id", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def flood_hotspots_by_district(flood: DataFrame) -> DataFrame:
    """Cleaned reports per district and local hour of day, with mean and max depth."""
    return (
        flood.filter(F.col("hour_timestamp").isNotNull())
        .groupBy("district", F.hour("hour_timestamp").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            round_half_up(F.avg("depth_cm"), 2).alias("avg_depth_cm"),
            F.max("depth_cm").alias("max_depth_cm"),
        )
    )


# Heat-map cells are squares of this many degrees (about 1.1 km at the city's latitude).
HEATMAP_CELL_DEG = 0.01
# Depth (cm) bounds of the heat-map intensity levels: below 10 low, below 30 medium, else high.
HEATMAP_LEVELS = ((10, "low"), (30, "medium"))


def cell_of(c, size: float = HEATMAP_CELL_DEG):
    """South-west corner of the cell holding coordinate ``c`` (cells per degree is whole)."""
    per_degree = round(1 / size)
    return F.floor(F.col(c) * F.lit(per_degree)) / F.lit(per_degree)


def _cell(c, size: float):
    return cell_of(c, size).alias(f"cell_{c}")


def catalog_cells(catalog: DataFrame, size: float = HEATMAP_CELL_DEG) -> DataFrame:
    """Flood-prone catalog points per heat-map cell, with their highest nominal severity."""
    rank = F.when(F.col("nominal_severity") == "high", 3).when(F.col("nominal_severity") == "medium", 2).when(
        F.col("nominal_severity") == "low", 1
    )
    cells = catalog.select(
        cell_of("latitude", size).alias("cell_lat"),
        cell_of("longitude", size).alias("cell_lng"),
        rank.alias("rank"),
    )
    agg = cells.groupBy("cell_lat", "cell_lng").agg(
        F.count(F.lit(1)).alias("catalog_points"), F.max("rank").alias("rank")
    )
    label = F.when(F.col("rank") == 3, "high").when(F.col("rank") == 2, "medium").when(F.col("rank") == 1, "low")
    return agg.select("cell_lat", "cell_lng", "catalog_points", label.alias("catalog_severity"))


def flood_heatmap(flood: DataFrame, catalog: DataFrame, size: float = HEATMAP_CELL_DEG, window: str = "1 hour") -> DataFrame:
    """Flood intensity per map cell and local hour, with the catalog points of the cell.

    ``flood`` is cleaned reports (local ``timestamp``); on a stream, give it a
    watermark on ``timestamp`` and each hour's cells are emitted once it passes.
    The catalog is a fixed list of points checked to its expected size, so its
    per-cell table is broadcast.
    """
    level = None
    for bound, label in HEATMAP_LEVELS:
        level = F.when(F.col("max_depth_cm") < bound, label) if level is None else level.when(
            F.col("max_depth_cm") < bound, label
        )
    level = F.when(F.col("max_depth_cm").isNull(), F.lit(None).cast("string")).otherwise(level.otherwise("high"))
    cells = (
        flood.filter(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", window).alias("w"), _cell("lat", size), _cell("lng", size))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.avg("depth_cm").alias("avg_depth_cm"),
            F.max("depth_cm").alias("max_depth_cm"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("cell_lat"),
            F.col("cell_lng"),
            "reports",
            round_half_up(F.col("avg_depth_cm"), 2).alias("avg_depth_cm"),
            "max_depth_cm",
        )
        .withColumn("intensity_level", level)
    )
    return cells.join(F.broadcast(catalog_cells(catalog, size)), ["cell_lat", "cell_lng"], "left").select(
        "window_start", "cell_lat", "cell_lng", "reports", "avg_depth_cm", "max_depth_cm", "intensity_level",
        F.coalesce("catalog_points", F.lit(0)).alias("catalog_points"), "catalog_severity",
    )
