"""The daily run: from CSV feeds to stored layers, the feature table and ten reports."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.operators import clean, reports as R
from monsoon.operators.features import final_features
from monsoon.sources.current import publish_run
from monsoon.sources.files import csv_feed, csv_report_sink, parquet_sink

#: The reports with the columns that name a row; all other columns are numbers.
REPORTS = {
    "rain_impact": (R.rain_impact, ("serviceType", "rain_level")),
    "compound_risk": (R.compound_risk, ("risk_segment",)),
    "late_hotspots": (R.late_hotspots, ("serviceType", "rain_level")),
    "income_penalty": (R.income_penalty, ("context_segment",)),
    "pricing_what_if": (R.pricing_what_if, ("context_segment",)),
    "route_summary": (R.route_summary, ("context_segment",)),
    "route_distance": (R.route_distance, ("context_segment",)),
    "route_duration": (R.route_duration, ("context_segment",)),
    "route_efficiency": (R.route_efficiency, ("context_segment",)),
    "severity_correlation": (R.severity_correlation, ()),
}

#: The layers with the feed and the cleaning step that they come from.
LAYERS = {
    "processed_orders": ("deliveries", clean.clean_orders),
    "processed_weather": ("weather_hourly", clean.clean_weather),
    "cleaned_flood": ("flood_reports", clean.clean_flood),
    "processed_market": ("market_snapshots", clean.clean_market),
}


def report_numbers(name: str, report: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """A report with one row per number: ``report``, ``segment``, ``measure``, ``value``."""
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in keys]
    segment = F.concat_ws("/", *keys) if keys else F.lit("")
    return report.select(F.lit(name).alias("report"), segment.alias("segment"), F.inline(F.array(*measures)))


def run_daily_batch(spark: SparkSession, feed_dir: str, out_dir: str) -> DataFrame:
    """Clean the four CSV feeds of ``feed_dir``, build the feature table from the stored layers and report on it.

    Everything is written under the new folder ``out_dir``. The last step makes all of
    it current at once, so a run that fails leaves the one before it current;
    ``sources.current.current_layer`` finds the layers and reports by name.
    Returns one row per number of the ten reports.
    """
    written = {}
    for layer, (feed, cleaned) in LAYERS.items():
        path = parquet_sink(cleaned(csv_feed(spark, os.path.join(feed_dir, feed), feed)), os.path.join(out_dir, layer))
        written[layer] = path
    orders, weather, flood, market = (spark.read.parquet(written[layer]) for layer in LAYERS)
    written["final_features"] = parquet_sink(final_features(orders, weather, flood, market), os.path.join(out_dir, "final_features"))
    features = spark.read.parquet(written["final_features"])
    numbers = []
    for name, (report, keys) in REPORTS.items():
        written[name] = parquet_sink(report(features).coalesce(1), os.path.join(out_dir, "reports_parquet", name))
        stored = spark.read.parquet(written[name])
        csv_report_sink(stored, os.path.join(out_dir, "reports", name))
        numbers.append(report_numbers(name, stored, keys))
    publish_run(spark, written)
    return reduce(DataFrame.union, numbers)
