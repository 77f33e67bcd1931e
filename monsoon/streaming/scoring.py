"""Weather-aware ETA scoring of live order/reading pairs.

Each pair is scored by its service's ``normal`` model, folded into a linear
expression (``monsoon.operators.eta.score_column``), so scoring is one
projection inside the join's stage: no model call per row, no per-service
branch, no union. The flood features are 0 on the live path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon import config
from monsoon.functions import labels as L
from monsoon.functions import timeparse as tp
from monsoon.operators import eta

SCORED_COLUMNS = ("order_id", "serviceType", "shipping_km", "eta_min", "context")


def scorable_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs the stream scores: express service with distance and congestion known."""
    return pairs.filter(
        L.is_express() & F.col("distance_km").isNotNull() & F.col("traffic_congestion_index").isNotNull()
    )


def score_pairs(pairs: DataFrame, terms: dict, tz: str = config.LOCAL_TZ) -> DataFrame:
    """ETA per scorable pair with its weather context and the JSON ``value`` to publish.

    ``terms`` maps (service, context) to model terms; only ``normal`` models are used.
    """
    normal = {(s, c): t for (s, c), t in terms.items() if c == "normal"}
    rows = scorable_pairs(pairs).filter(F.col("serviceType").isin(*[s for s, _ in normal]))
    local_hour = F.hour(tp.to_local("order_time", tz))
    features = rows.select(
        "*",
        F.col("distance_km").alias("shipping_km"),
        (F.col("traffic_congestion_index") * F.col("traffic_congestion_index")).alias("traffic_penalty"),
        F.lit(0.0).alias("flood_severity"),
        F.lit(0).alias("flood_peak_interaction"),
        L.peak_hour_flag(local_hour).alias("is_peak_hour"),
    ).filter(eta.complete(eta.FEATURES))
    scored = features.select(
        "order_id",
        "serviceType",
        "shipping_km",
        eta.score_column(normal, F.col("serviceType"), F.lit("normal")).alias("eta_min"),
        L.stream_context("prcp_mm").alias("context"),
    )
    return scored.withColumn("value", F.to_json(F.struct(*SCORED_COLUMNS)))


def context_counts(pairs: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Scored pairs per local hour, service and weather context.

    Grouped on a one-hour event-time window of the order time, so on a stream
    each hour's counts are emitted once the watermark passes the hour. The
    local zone is a whole-hour offset, so UTC hour windows are local hours.
    """
    rows = scorable_pairs(pairs)
    grouped = rows.groupBy(
        F.window("order_time", "1 hour").alias("w"), "serviceType", L.stream_context("prcp_mm").alias("context")
    ).agg(F.count(F.lit(1)).alias("pairs"))
    return grouped.select(
        tp.to_local(F.col("w.start"), tz).alias("window_start"), "serviceType", "context", "pairs"
    )
