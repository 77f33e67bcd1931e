"""Serving feeds: posted ETA comparisons and stored forecast-service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon import config
from monsoon.functions.numeric import round_half_up
from monsoon.functions import jsontext
from monsoon.functions import timeparse as tp

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField(
            "current_weather",
            T.StructType(
                [
                    T.StructField("temperature", T.DoubleType()),
                    T.StructField("weathercode", T.IntegerType()),
                ]
            ),
        ),
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)


def eta_delta_feed(submissions: DataFrame) -> DataFrame:
    """Original ETA, weather-adaptive ETA and their difference, newest first.

    The difference is taken before rounding; all three are rounded to 1 dp.
    """
    return submissions.select(
        "submission_id",
        "order_id",
        "distance",
        "current_context",
        round_half_up("original_eta", 1).alias("original_eta"),
        round_half_up("weather_adaptive_eta", 1).alias("adaptive_eta"),
        round_half_up(F.col("weather_adaptive_eta") - F.col("original_eta"), 1).alias("eta_delta"),
        "received_at",
    ).orderBy(F.desc("received_at"), F.desc("submission_id"))


def flatten_weather_responses(responses: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Current readings from stored hourly-forecast responses.

    Rain is the forecast's precipitation at the position of the local fetch hour
    in ``hourly.time`` (0.0 when that hour is absent); a NULL value there, an
    error status, an unreadable body or a missing field drops the response.
    """
    ok = responses.filter((F.col("status_code") == 200) & jsontext.is_json_object("body"))
    body = F.from_json("body", FORECAST_SCHEMA)
    df = ok.select(
        "response_id",
        "fetched_at",
        body.alias("b"),
        F.date_format(tp.to_local("fetched_at", tz), "yyyy-MM-dd'T'HH:00").alias("fetch_hour"),
    )
    pos = F.array_position(F.col("b.hourly.time"), F.col("fetch_hour"))
    value = F.try_element_at(F.col("b.hourly.precipitation"), pos.cast("int"))
    df = df.select(
        "response_id",
        F.col("fetched_at").alias("timestamp"),
        F.col("b.current_weather.temperature").alias("temperature"),
        F.col("b.current_weather.weathercode").alias("coco_code"),
        F.col("b.hourly.time").alias("times"),
        F.col("b.hourly.precipitation").alias("precip"),
        pos.alias("pos"),
        value.alias("value"),
    )
    complete = (
        F.col("temperature").isNotNull()
        & F.col("coco_code").isNotNull()
        & F.col("times").isNotNull()
        & F.col("precip").isNotNull()
        & ((F.col("pos") == 0) | F.col("value").isNotNull())
    )
    return df.filter(complete).select(
        "response_id",
        "timestamp",
        round_half_up("temperature", 1).alias("temp"),
        F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(round_half_up("value", 2)).alias("prcp_mm"),
        "coco_code",
    )
