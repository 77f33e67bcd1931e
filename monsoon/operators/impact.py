"""Composite weather impact per hour and estimated driver income per order.

Both are our own definitions, built from the same context the reports use, so
analysts get one number where the reports give several:

* The **weather impact score** (0-100) of an hour weighs rain, street-flood
  depth and congestion, each scaled to 0-1 against a saturation level:
  20 mm of rain in the hour, 50 cm of mean flood depth (impassable for
  motorbikes), and the top of the 0-10 congestion index. Missing parts count 0.
* The **estimated driver income** of an order is the hour's average delivery
  fee with the congestion and rain surcharges of the enriched market feed;
  per kilometre and per minute follow from it. The **route difficulty score**
  (0-100) weighs distance (saturating at 20 km), congestion, rain and flood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.functions import labels as L
from monsoon.functions.numeric import ratio_skipping_zero, round_half_up

RAIN_SATURATION_MM = 20.0
FLOOD_SATURATION_CM = 50.0
CONGESTION_MAX = 10.0
DISTANCE_SATURATION_KM = 20.0

IMPACT_WEIGHTS = {"rain": 0.4, "flood": 0.35, "traffic": 0.25}
DIFFICULTY_WEIGHTS = {"distance": 0.35, "traffic": 0.25, "rain": 0.2, "flood": 0.2}
IMPACT_LEVELS = ((25, "low"), (50, "moderate"), (75, "high"))


def _unit(c: Column, saturation: float) -> Column:
    """``c / saturation`` clamped to [0, 1]; NULL counts as 0."""
    return F.least(F.greatest(F.coalesce(c, F.lit(0.0)) / F.lit(saturation), F.lit(0.0)), F.lit(1.0))


def impact_level(score: Column) -> Column:
    expr = None
    for bound, label in IMPACT_LEVELS:
        expr = F.when(score < bound, label) if expr is None else expr.when(score < bound, label)
    return expr.otherwise("severe")


def weather_impact_score(hourly: DataFrame) -> DataFrame:
    """Impact score per local hour of an ``hourly_context`` table."""
    rain = _unit(F.col("prcp_mm"), RAIN_SATURATION_MM)
    flood = _unit(F.col("flood_avg_depth_cm"), FLOOD_SATURATION_CM)
    traffic = _unit(F.col("traffic_congestion_index"), CONGESTION_MAX)
    w = IMPACT_WEIGHTS
    score = F.lit(100.0) * (F.lit(w["rain"]) * rain + F.lit(w["flood"]) * flood + F.lit(w["traffic"]) * traffic)
    df = hourly.select(
        "hour_timestamp",
        "prcp_mm",
        "flood_avg_depth_cm",
        "traffic_congestion_index",
        round_half_up(rain, 4).alias("rain_component"),
        round_half_up(flood, 4).alias("flood_component"),
        round_half_up(traffic, 4).alias("traffic_component"),
        round_half_up(score, 1).alias("impact_score"),
    )
    return df.withColumn("impact_level", impact_level(F.col("impact_score")))


def estimated_driver_income(features: DataFrame) -> DataFrame:
    """Per order: surcharged fee, income per km and per minute, and route difficulty."""
    level = L.congestion_level("traffic_congestion_index")
    income = round_half_up(
        F.col("delivery_fee_avg_vnd") * L.congestion_fee_multiplier(level) * L.rain_fee_multiplier("rain_flag"), 0
    )
    km = F.col("shippingDistance") / 1000
    d = DIFFICULTY_WEIGHTS
    difficulty = F.lit(100.0) * (
        F.lit(d["distance"]) * _unit(km, DISTANCE_SATURATION_KM)
        + F.lit(d["traffic"]) * _unit(F.col("traffic_congestion_index"), CONGESTION_MAX)
        + F.lit(d["rain"]) * _unit(F.col("prcp_mm"), RAIN_SATURATION_MM)
        + F.lit(d["flood"]) * _unit(F.col("flood_avg_depth_cm"), FLOOD_SATURATION_CM)
    )
    rows = features.select(
        "id",
        "serviceType",
        L.economic_context().alias("context_segment"),
        km.alias("shipping_km"),
        "actual_duration_min",
        income.alias("estimated_driver_income_vnd"),
        round_half_up(difficulty, 1).alias("route_difficulty_score"),
    )
    return rows.select(
        "id",
        "serviceType",
        "context_segment",
        "shipping_km",
        "actual_duration_min",
        "estimated_driver_income_vnd",
        round_half_up(
            F.when(F.col("shipping_km") > 0, F.col("estimated_driver_income_vnd") / F.col("shipping_km")), 2
        ).alias("income_per_km"),
        round_half_up(
            F.when(
                F.col("actual_duration_min") > 0,
                ratio_skipping_zero("estimated_driver_income_vnd", "actual_duration_min"),
            ),
            2,
        ).alias("income_per_min"),
        "route_difficulty_score",
    )
