"""Composite scores and the flood heat map, checked against direct computations."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from monsoon.operators import flood as fl
from monsoon.operators.impact import estimated_driver_income, weather_impact_score
from monsoon.plans import layers
from monsoon.plans import queries as Q


def test_impact_score_by_hand(spark):
    rows = [
        ("2024-01-01 00:00:00", 10.0, 25.0, 5.0),   # half of each saturation
        ("2024-01-01 01:00:00", 40.0, 80.0, 12.0),  # beyond every saturation
        ("2024-01-01 02:00:00", None, 0.0, None),   # made-up hour with nothing known
    ]
    hourly = spark.createDataFrame(rows, "h string, prcp_mm double, flood_avg_depth_cm double, traffic_congestion_index double")
    hourly = hourly.withColumn("hour_timestamp", F.to_timestamp("h")).drop("h")
    got = {r.hour_timestamp.hour: (r.impact_score, r.impact_level) for r in weather_impact_score(hourly).collect()}
    assert got[0] == (50.0, "high")
    assert got[1] == (100.0, "severe")
    assert got[2] == (0.0, "low")


def test_driver_income_by_hand(spark):
    cols = (
        "id string, serviceType string, has_flood int, is_heavy_rain int, shippingDistance double, "
        "actual_duration_min double, delivery_fee_avg_vnd long, traffic_congestion_index double, rain_flag int, "
        "prcp_mm double, flood_avg_depth_cm double"
    )
    # Made-up orders with their hour's context.
    rows = [
        ("a", "3h", 0, 0, 10000.0, 50.0, 20000, 9.0, 1, 0.0, 0.0),   # gridlock and rain: 20000 * 1.5 * 1.2
        ("b", "5h", 1, 1, 0.0, 0.0, 25000, 3.0, 0, 25.0, 60.0),     # zero distance and duration: no ratios
        ("c", "3h", 0, 0, 4000.0, -5.0, None, None, None, None, 0.0),  # made-up row with no market context
    ]
    got = {r.id: r for r in estimated_driver_income(spark.createDataFrame(rows, cols)).collect()}
    assert got["a"].estimated_driver_income_vnd == 36000.0
    assert got["a"].income_per_km == 3600.0 and got["a"].income_per_min == 720.0
    assert got["a"].route_difficulty_score == pytest.approx(100 * (0.35 * 0.5 + 0.25 * 0.9), abs=0.05)
    assert got["b"].estimated_driver_income_vnd == 25000.0
    assert got["b"].income_per_km is None and got["b"].income_per_min is None
    assert got["b"].context_segment == "rain_flood"
    assert got["c"].estimated_driver_income_vnd is None and got["c"].income_per_min is None


def test_heatmap_counts_every_cleaned_report(spark, medium):
    cells = Q.live_flood_heatmap(spark, medium)
    reports = layers.cleaned_flood(spark, medium).filter(F.col("timestamp").isNotNull()).count()
    assert cells.agg(F.sum("reports")).first()[0] == reports
    assert cells.groupBy("window_start", "cell_lat", "cell_lng").count().filter("count > 1").count() == 0
