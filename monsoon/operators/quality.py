"""Data-quality checks and the hourly context table.

These answer "can the join be trusted?": repeated or incomplete orders,
hours with more than one context row (which multiply orders in the join),
hours with no context at all, and row counts per layer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.operators.clean import ORDER_COLUMNS

CATALOG_COLUMNS = (
    "flood_point_id", "street_name", "district", "latitude", "longitude", "nominal_severity",
)
CATALOG_ROWS = 159


class CatalogShapeError(ValueError):
    """The flood-point catalog has the wrong columns or row count."""


def row_fingerprint(columns) -> "F.Column":
    """64-bit hash of the values of ``columns`` and of which of them are NULL.

    The NULL bitmask keeps a NULL in one column from matching a NULL in
    another. Rows are only ever compared within one order id, a handful of
    versions, so a 64-bit hash leaves a collision chance far below one in a
    billion billion.
    """
    mask = F.lit(0)
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return F.xxhash64(mask, *[F.col(c) for c in columns])


def validate_orders(deliveries: DataFrame) -> DataFrame:
    """One row per (id, problem) found in raw delivery rows.

    Two grouped aggregates: identical rows first, then per id, both partially
    aggregated in each task. Identical rows are grouped on the id and a
    fingerprint of the other 17 columns, so the shuffle carries a short hash
    instead of whole rows with their addresses and image links.
    """
    others = [c for c in ORDER_COLUMNS if c != "id"]
    missing_time = F.col("createdAt").isNull() | F.col("deliveredAt").isNull() | F.col(
        "expectedDeliveryTime"
    ).isNull()
    missing_coords = (
        F.col("senderLat").isNull() | F.col("senderLng").isNull()
        | F.col("receiverLat").isNull() | F.col("receiverLng").isNull()
    )
    identical = deliveries.groupBy("id", row_fingerprint(others).alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(missing_time).alias("missing_time"),
        F.first(missing_coords).alias("missing_coords"),
    )
    per_id = identical.groupBy("id").agg(
        F.sum("copies").alias("rows"),
        F.max("copies").alias("max_copies"),
        F.sum(F.when(F.col("missing_time"), F.col("copies")).otherwise(0)).alias("time_rows"),
        F.sum(F.when(F.col("missing_coords"), F.col("copies")).otherwise(0)).alias("coord_rows"),
    )
    problems = F.array(
        F.when(F.col("rows") > 1, F.struct(F.lit("repeated_id").alias("p"), F.col("rows").alias("n"))),
        F.when(F.col("max_copies") > 1, F.struct(F.lit("exact_repeat").alias("p"), F.col("rows").alias("n"))),
        F.when(F.col("time_rows") > 0, F.struct(F.lit("missing_time").alias("p"), F.col("time_rows").alias("n"))),
        F.when(
            F.col("coord_rows") > 0, F.struct(F.lit("missing_coordinates").alias("p"), F.col("coord_rows").alias("n"))
        ),
    )
    return (
        per_id.select("id", F.explode(problems).alias("x"))
        .filter(F.col("x").isNotNull())
        .select("id", F.col("x.p").alias("problem"), F.col("x.n").cast("long").alias("row_count"))
    )


def problem_counts(quarantine: DataFrame) -> DataFrame:
    """Ids and rows per problem of a ``validate_orders`` result."""
    return quarantine.groupBy("problem").agg(
        F.count(F.lit(1)).alias("ids"), F.sum("row_count").alias("rows")
    )


def duplicate_context_hours(weather: DataFrame, market: DataFrame) -> DataFrame:
    """Hours holding more than one weather or market row."""

    def repeated(df: DataFrame, source: str) -> DataFrame:
        return (
            df.filter(F.col("hour_timestamp").isNotNull())
            .groupBy("hour_timestamp")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select(F.lit(source).alias("source"), "hour_timestamp", "row_count")
        )

    return repeated(weather, "weather").unionByName(repeated(market, "market"))


def orders_without_context(orders: DataFrame, weather: DataFrame, market: DataFrame) -> DataFrame:
    """Local hours whose orders lack a weather or a market row.

    The hour sets of the context tables are small (one row per hour), so they
    join to the per-hour order counts, not to the orders themselves.
    """
    per_hour = orders.groupBy("hour_timestamp").agg(F.count(F.lit(1)).alias("orders"))
    w = weather.select("hour_timestamp").filter(F.col("hour_timestamp").isNotNull()).distinct()
    m = market.select("hour_timestamp").filter(F.col("hour_timestamp").isNotNull()).distinct()
    joined = (
        per_hour.join(w.withColumn("has_weather", F.lit(True)), "hour_timestamp", "left")
        .join(m.withColumn("has_market", F.lit(True)), "hour_timestamp", "left")
        .select(
            "hour_timestamp",
            "orders",
            F.coalesce("has_weather", F.lit(False)).alias("has_weather"),
            F.coalesce("has_market", F.lit(False)).alias("has_market"),
        )
    )
    return joined.filter(~(F.col("has_weather") & F.col("has_market")))


def hourly_context(weather: DataFrame, flood_hourly: DataFrame, market: DataFrame) -> DataFrame:
    """One row per local hour with weather, flood and market context."""
    w = (
        weather.filter(F.col("hour_timestamp").isNotNull())
        .groupBy("hour_timestamp")
        .agg(
            F.count(F.lit(1)).alias("weather_rows"),
            F.max("prcp_mm").alias("prcp_mm"),
            F.max("is_heavy_rain").alias("is_heavy_rain"),
        )
    )
    f = flood_hourly.filter(F.col("hour_timestamp").isNotNull()).select(
        "hour_timestamp", "has_flood", "flood_point_count", "flood_avg_depth_cm"
    )
    m = (
        market.filter(F.col("hour_timestamp").isNotNull())
        .groupBy("hour_timestamp")
        .agg(
            F.count(F.lit(1)).alias("market_rows"),
            F.avg("traffic_congestion_index").alias("traffic_congestion_index"),
            F.avg("delivery_fee_avg_vnd").alias("delivery_fee_avg_vnd"),
        )
    )
    joined = w.join(f, "hour_timestamp", "full_outer").join(m, "hour_timestamp", "full_outer")
    return joined.select(
        "hour_timestamp",
        F.coalesce("weather_rows", F.lit(0)).cast("long").alias("weather_rows"),
        F.coalesce("market_rows", F.lit(0)).cast("long").alias("market_rows"),
        "prcp_mm",
        "is_heavy_rain",
        F.coalesce("has_flood", F.lit(0)).alias("has_flood"),
        F.coalesce("flood_point_count", F.lit(0)).cast("long").alias("flood_point_count"),
        F.when(F.col("has_flood").isNull(), 0.0).otherwise(F.col("flood_avg_depth_cm")).alias("flood_avg_depth_cm"),
        "traffic_congestion_index",
        "delivery_fee_avg_vnd",
    )


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named layer, computed in one job as a union of global counts."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        for name, df in layers.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def check_catalog_shape(catalog: DataFrame, rows: int = CATALOG_ROWS) -> DataFrame:
    """Raise ``CatalogShapeError`` unless the catalog has the expected columns and size."""
    if tuple(catalog.columns) != CATALOG_COLUMNS and sorted(catalog.columns) != sorted(CATALOG_COLUMNS):
        raise CatalogShapeError(f"catalog columns {catalog.columns} differ from {list(CATALOG_COLUMNS)}")
    found = catalog.count()
    if found != rows:
        raise CatalogShapeError(f"catalog has {found} rows, expected {rows}")
    return catalog


def flood_catalog_profile(catalog: DataFrame, rows: int = CATALOG_ROWS) -> DataFrame:
    """Check the catalog's shape, then count points by nominal severity and by district."""
    catalog = check_catalog_shape(catalog, rows)

    def by(column: str) -> DataFrame:
        return catalog.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(column).alias("dimension"), "value", "count"
        )

    return by("nominal_severity").unionByName(by("district"))
