"""Cleaning of the four raw feeds into the processed layers.

Each function is a pure ``DataFrame -> DataFrame`` step: a narrow projection or
filter with no shuffle, so it fuses into the scan's code-generated stage and
Catalyst pushes later filters and column pruning through it to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from monsoon import config
from monsoon.functions.numeric import round_half_up
from monsoon.functions import labels as L
from monsoon.functions import timeparse as tp

ORDER_COLUMNS = (
    "id", "createdAt", "deliveredAt", "expectedDeliveryTime", "mdh", "package_name",
    "orderStatus", "senderAddress", "senderLat", "senderLng", "receiverAddress",
    "receiverLat", "receiverLng", "shippingDistance", "shipper", "weight", "serviceType", "image",
)
ORDER_TIME_COLUMNS = ("createdAt", "deliveredAt", "expectedDeliveryTime")

WEATHER_UNIT_NAMES = {
    "temp": "temp_c", "rhum": "rhum_pct", "prcp": "prcp_mm", "wdir": "wdir_deg",
    "wspd": "wspd_kmh", "cldc": "cldc_pct", "pres": "pres_hpa", "coco": "coco_code",
}

MARKET_MEASURES = (
    "fuel_price_vnd_liter", "traffic_congestion_index", "avg_vehicle_speed_kmh",
    "delivery_fee_avg_vnd", "freight_cost_index", "rice_price_vnd_kg", "veg_price_vnd_kg",
    "active_delivery_vehicles", "rain_flag", "road_incidents",
)

FLOOD_COLUMNS = (
    "flood_id", "timestamp", "street", "district", "lat", "lng", "depth_cm", "duration_min",
    "flood_level", "traffic_impact", "rainfall_trigger_mm", "source", "verified",
)


def clean_weather(raw: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Hourly station weather: local time, unit names, rain default, label, heavy-rain flag.

    One row per input row; repeated hours are kept (see ``duplicate_context_hours``).
    """
    measures = [
        (F.coalesce(F.col(src), F.lit(0.0)) if src == "prcp" else F.col(src)).alias(dst)
        for src, dst in WEATHER_UNIT_NAMES.items()
    ]
    df = raw.select(tp.to_local("timestamp", tz).alias("timestamp"), *measures)
    return df.select(
        "*",
        L.condition_label("coco_code").alias("condition_label"),
        L.heavy_rain_flag("prcp_mm", "coco_code").alias("is_heavy_rain"),
        tp.hour_key("timestamp").alias("hour_timestamp"),
    )


def clean_orders(raw: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Delivery rows with local times and the creation hour key; drops nothing."""
    cols = [
        tp.to_local(c, tz).alias(c) if c in ORDER_TIME_COLUMNS else F.col(c)
        for c in ORDER_COLUMNS
    ]
    df = raw.select(*cols)
    return df.withColumn("hour_timestamp", tp.hour_key("createdAt"))


def in_city(bbox: tuple[float, float, float, float] = config.CITY_BBOX):
    """Predicate: inside the city box, bounds included; NULL is outside."""
    lat_min, lat_max, lng_min, lng_max = bbox
    inside = F.col("lat").between(lat_min, lat_max) & F.col("lng").between(lng_min, lng_max)
    return F.coalesce(inside, F.lit(False))


def trusted_report(sources: tuple[str, ...] = config.TRUSTED_SOURCES):
    """Predicate: verified, or reported by a trusted source (compared exactly)."""
    return F.coalesce(F.col("verified"), F.lit(False)) | F.coalesce(
        F.col("source").isin(*sources), F.lit(False)
    )


def clean_flood(
    raw: DataFrame,
    tz: str = config.LOCAL_TZ,
    bbox: tuple[float, float, float, float] = config.CITY_BBOX,
    sources: tuple[str, ...] = config.TRUSTED_SOURCES,
) -> DataFrame:
    """Flood reports: local time, in-city trusted rows, severity score, hour key.

    Rows whose time cannot be parsed are kept with a NULL time and hour.
    Re-sent copies are kept; they weigh in the roll-ups as the feed sends them.
    """
    local = tp.to_local(tp.parse_utc_text("timestamp"), tz)
    df = raw.filter(in_city(bbox) & trusted_report(sources)).select(
        *[local.alias(c) if c == "timestamp" else F.col(c) for c in FLOOD_COLUMNS]
    )
    return df.select(
        "*",
        (F.lit(0.7) * F.col("depth_cm") + F.lit(0.3) * F.col("duration_min")).alias("severity_score"),
        tp.hour_key("timestamp").alias("hour_timestamp"),
    )


def clean_market(raw: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Market snapshots: parsed local time, congestion level, floored hour key."""
    local = tp.to_local(tp.parse_utc_text("timestamp"), tz)
    df = raw.select(local.alias("timestamp"), *MARKET_MEASURES)
    return df.select(
        "*",
        L.congestion_level("traffic_congestion_index").alias("congestion_level"),
        tp.hour_key("timestamp").alias("hour_timestamp"),
    )


def enrich_market(raw: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Driver-income market features, keyed on the nearest hour.

    Measures become doubles (``rain_flag`` stays an integer), then fuel cost per
    km, a market pressure index, and the congestion- and rain-adjusted fee.
    """
    local = tp.to_local(tp.parse_strict_utc_text("timestamp"), tz)
    measures = [
        F.col(c) if c == "rain_flag" else F.col(c).cast("double").alias(c) for c in MARKET_MEASURES
    ]
    df = raw.select(local.alias("timestamp"), *measures)
    df = df.select(
        "*",
        L.congestion_level("traffic_congestion_index").alias("congestion_level"),
        round_half_up(F.lit(0.02) * F.col("fuel_price_vnd_liter"), 0).alias("fuel_cost_per_km_vnd"),
        round_half_up(
            F.lit(0.4) * F.col("freight_cost_index")
            + F.lit(0.4) * F.col("traffic_congestion_index")
            + F.lit(0.2) * F.col("road_incidents"),
            2,
        ).alias("market_pressure_index"),
        tp.nearest_hour_key("timestamp").alias("hour_timestamp"),
    )
    df = df.select(
        "*",
        L.congestion_fee_multiplier("congestion_level").alias("congestion_fee_multiplier"),
        L.rain_fee_multiplier("rain_flag").alias("rain_fee_multiplier"),
    )
    return df.withColumn(
        "adjusted_delivery_fee_vnd",
        round_half_up(
            F.col("delivery_fee_avg_vnd") * F.col("congestion_fee_multiplier") * F.col("rain_fee_multiplier"),
            0,
        ),
    )
