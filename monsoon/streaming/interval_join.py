"""Order/weather pairing within ten minutes: the live join behind the ETA stream.

Distribution. A stream-stream join on a constant key puts all state in one
partition. Here each order is keyed on the 20-minute bucket of its event
time and a salt drawn from its message id; each reading is copied into every
bucket its +-10-minute window touches (at most two) and into every salt. An
order therefore meets every reading within range exactly once, and both the
backlog of a replay (many buckets) and live traffic (one or two buckets,
spread over the salts) are shared by many tasks. Each copy of a reading is kept
as join state, so there are few salts unless a busy live topic asks for more.

State. Both sides carry a 10-minute event-time watermark and the join keeps
the exact time range in its condition, so Spark evicts order and reading
state once the watermark passes it.

The functions work unchanged on batch DataFrames (a finished replay), where
the watermark is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon import config

BUCKET_SECONDS = 2 * config.STREAM_JOIN_SECONDS


def _bucket(ts: Column, offset_seconds: int = 0) -> Column:
    micros = F.unix_micros(ts) + F.lit(offset_seconds * 1_000_000)
    return F.floor(micros / F.lit(BUCKET_SECONDS * 1_000_000))


def keyed_orders(orders: DataFrame, salts: int, watermark: str = config.STREAM_WATERMARK) -> DataFrame:
    return (
        orders.filter(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
        .select(
            F.col("message_id").alias("order_message_id"),
            "order_id",
            "distance_km",
            "traffic_congestion_index",
            "serviceType",
            F.col("event_time").alias("order_time"),
            _bucket(F.col("event_time")).alias("o_bucket"),
            F.pmod(F.xxhash64("message_id"), F.lit(salts)).alias("o_salt"),
        )
    )


def keyed_readings(readings: DataFrame, salts: int, watermark: str = config.STREAM_WATERMARK) -> DataFrame:
    half = config.STREAM_JOIN_SECONDS
    buckets = F.sequence(_bucket(F.col("timestamp"), -half), _bucket(F.col("timestamp"), half))
    return (
        readings.filter(F.col("timestamp").isNotNull())
        .withWatermark("timestamp", watermark)
        .select(
            F.col("message_id").alias("reading_message_id"),
            F.col("timestamp").alias("reading_time"),
            "prcp_mm",
            F.explode(buckets).alias("r_bucket"),
        )
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("r_salt"))
    )


def _pair_condition(seconds: int) -> Column:
    window = F.expr(f"INTERVAL {seconds} SECONDS")
    return (
        (F.col("o_bucket") == F.col("r_bucket"))
        & (F.col("o_salt") == F.col("r_salt"))
        & (F.col("order_time") >= F.col("reading_time") - window)
        & (F.col("order_time") <= F.col("reading_time") + window)
    )


PAIR_COLUMNS = (
    "order_message_id", "reading_message_id", "order_id", "distance_km", "traffic_congestion_index",
    "serviceType", "order_time", "reading_time", "prcp_mm",
)


def pair_orders_with_readings(
    orders: DataFrame, readings: DataFrame, salts: int = config.STREAM_JOIN_SALTS, seconds: int = config.STREAM_JOIN_SECONDS
) -> DataFrame:
    """Every (order message, reading message) pair at most ``seconds`` apart, bounds included.

    ``orders`` is decoded order rows (``event_time``), ``readings`` decoded
    weather rows (``timestamp``). Re-delivered messages pair again; orders with
    no reading in range yield nothing (see ``unmatched_orders``).
    """
    joined = keyed_orders(orders, salts).join(keyed_readings(readings, salts), _pair_condition(seconds), "inner")
    return joined.select(*PAIR_COLUMNS)


def unmatched_orders(
    orders: DataFrame, readings: DataFrame, salts: int = config.STREAM_JOIN_SALTS, seconds: int = config.STREAM_JOIN_SECONDS
) -> DataFrame:
    """Order messages with an event time but no reading within ``seconds``.

    On a stream this is a left outer join: a row is emitted, final, once the
    watermark has passed the order's window.
    """
    joined = keyed_orders(orders, salts).join(
        keyed_readings(readings, salts), _pair_condition(seconds), "left_outer"
    )
    return joined.filter(F.col("reading_message_id").isNull()).select(
        F.col("order_message_id").alias("message_id"), "order_id", "order_time"
    )
