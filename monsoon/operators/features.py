"""The ``final_features`` table: each order joined to its creation hour's context.

Plan shape. The three context feeds (weather, the flood roll-up and market) are
keyed by local hour, so together they hold at most a few rows per hour of
history whatever the number of orders. They are first combined into one hourly
context table with full outer joins (small shuffles), its row count is checked,
and it is broadcast to the order table in a single left join. The fact table is
then never shuffled: scan, join and derived columns run in one code-generated
stage per file split. Beyond the row limit the join falls back to a shuffle
join on the hour key, where adaptive execution splits skewed hours.

Combining first is equivalent to the left-join chain order ⟕ weather ⟕ flood
⟕ market: an hour with k weather and n market rows repeats its orders
max(k, 1) · max(n, 1) times either way, and a NULL hour matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon import config
from monsoon.functions import labels as L
from monsoon.functions import timeparse as tp
from monsoon.operators.flood import flood_by_hour

FLOOD_ZERO_FILLS = {
    "flood_avg_depth_cm": 0.0,
    "flood_avg_severity": 0.0,
    "avg_rainfall_trigger_mm": 0.0,
    "flood_point_count": 0,
    "has_flood": 0,
}


def hourly_context_rows(weather: DataFrame, flood_hourly: DataFrame, market: DataFrame) -> DataFrame:
    """Weather, flood and market rows combined per hour, ready to join to orders."""
    w = weather.filter(F.col("hour_timestamp").isNotNull()).withColumnRenamed(
        "timestamp", "weather_timestamp"
    )
    f = flood_hourly.filter(F.col("hour_timestamp").isNotNull())
    m = (
        market.drop("congestion_level", "fee_multiplier", "adjusted_fee")
        .filter(F.col("hour_timestamp").isNotNull())
        .withColumnRenamed("timestamp", "market_timestamp")
    )
    return w.join(f, "hour_timestamp", "full_outer").join(m, "hour_timestamp", "full_outer")


def bounded_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Cache ``df``, count it, and mark it for broadcast only under ``max_rows``."""
    df = df.cache()
    rows = df.count()
    if rows <= max_rows:
        return F.broadcast(df), True
    return df, False


# Cached hourly context tables, by the plans and files they were built from.
_CONTEXTS: dict[tuple, DataFrame] = {}


def _inputs_fingerprint(frames: list[DataFrame]) -> tuple | None:
    """Plans of ``frames`` plus the names of their input files.

    Each file's size and modification time count too, for files rewritten in place.
    None when a frame has no input files (built in memory): never reused.
    """
    listed = [df.inputFiles() for df in frames]
    if not all(listed):
        return None
    spark = frames[0].sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for f in sorted({f for names in listed for f in names}):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        files.append((f, status.getLen(), status.getModificationTime()))
    return (spark.sparkContext.applicationId, tuple(df.semanticHash() for df in frames), tuple(files))


def checked_context(weather: DataFrame, flood: DataFrame, market: DataFrame, max_rows: int) -> DataFrame:
    """The hourly context, cached and size-checked once per unchanged input.

    Reports run one after another in a session share the cached table instead
    of rebuilding it; a change to any input file or plan builds a new one and
    releases the old.
    """
    key = _inputs_fingerprint([weather, flood, market])
    if key is not None and (key, max_rows) in _CONTEXTS:
        return _CONTEXTS[(key, max_rows)]
    context, _ = bounded_broadcast(hourly_context_rows(weather, flood_by_hour(flood), market), max_rows)
    if key is not None:
        for old in [k for k in _CONTEXTS if k[0][:2] == key[:2] or k[0][0] != key[0]]:
            _CONTEXTS.pop(old).unpersist()
        _CONTEXTS[(key, max_rows)] = context
    return context


def delivery_measures() -> list[Column]:
    """Durations, delay, lateness, calendar and rain level of a joined order row."""
    actual = F.round(tp.whole_seconds_between("createdAt", "deliveredAt") / 60, 2)
    expected = F.round(tp.whole_seconds_between("createdAt", "expectedDeliveryTime") / 60, 2)
    return [
        actual.alias("actual_duration_min"),
        expected.alias("expected_duration_min"),
    ]


def add_measures(joined: DataFrame) -> DataFrame:
    filled = [
        F.coalesce(F.col(c), F.lit(FLOOD_ZERO_FILLS[c])).alias(c) if c in FLOOD_ZERO_FILLS else F.col(c)
        for c in joined.columns
    ]
    df = joined.select(*filled, *delivery_measures())
    delay = F.round(F.col("actual_duration_min") - F.col("expected_duration_min"), 2)
    df = df.withColumn("delay_min", delay)
    return df.select(
        "*",
        F.when(F.col("delay_min") > 0, 1).otherwise(0).alias("is_late"),
        F.hour("createdAt").alias("order_hour"),
        F.dayofweek("createdAt").alias("order_dow"),
        L.rain_level("prcp_mm").alias("rain_level"),
    )


def final_features(
    orders: DataFrame,
    weather: DataFrame,
    flood: DataFrame,
    market: DataFrame,
    max_broadcast_rows: int = config.MAX_BROADCAST_CONTEXT_ROWS,
) -> DataFrame:
    """Cleaned orders left-joined to weather, flood roll-up and market of their hour.

    ``flood`` is the cleaned flood layer; it is rolled up per hour here.
    """
    context = checked_context(weather, flood, market, max_broadcast_rows)
    joined = orders.join(context, "hour_timestamp", "left")
    return add_measures(joined)
