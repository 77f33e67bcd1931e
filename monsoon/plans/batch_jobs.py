"""Batch jobs that write the processed layers and the report files.

Each job takes the raw-table folder and a fresh output folder for the run,
writes its layers there, and returns the written table read back. Its last step
publishes them as the current layers; nothing is ever deleted. Errors
propagate, so a failed report fails the run.

One-file CSV copies go through a single task; they are written only for
tables of bounded size (weather, market, reports, the inspection slice).
Layers that grow with the order volume (orders, flood reports) get a CSV
copy written in parallel, one file per task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.operators import reports as R
from monsoon.operators.flood import flood_by_point_hour
from monsoon.operators.upsert import PartitionedSnapshotTable, merge_batch
from monsoon.plans import layers
from monsoon.sources.current import publish
from monsoon.sources.files import csv_report_sink, parquet_sink


def _csv_parallel(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").option("header", "true").csv(path)
    return path


def _write_layer(spark: SparkSession, df: DataFrame, out_dir: str, name: str, one_file_csv: bool) -> DataFrame:
    path = parquet_sink(df, os.path.join(out_dir, name))
    written = spark.read.parquet(path)
    csv_path = os.path.join(out_dir, f"{name}_csv")
    if one_file_csv:
        csv_report_sink(written, csv_path)
    else:
        _csv_parallel(written, csv_path)
    publish(spark, name, path)
    return written


def process_weather(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return _write_layer(spark, layers.processed_weather(spark, data_dir), out_dir, "processed_weather", True)


def process_orders(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return _write_layer(spark, layers.processed_orders(spark, data_dir), out_dir, "processed_orders", False)


def process_flood(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Cleaned flood layer (Parquet and CSV) plus the point-hour roll-up (Parquet)."""
    cleaned = _write_layer(spark, layers.cleaned_flood(spark, data_dir), out_dir, "cleaned_flood", False)
    path = parquet_sink(flood_by_point_hour(cleaned), os.path.join(out_dir, "flood_point_hour"))
    publish(spark, "flood_point_hour", path)
    return cleaned


def process_market(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return _write_layer(spark, layers.processed_market(spark, data_dir), out_dir, "processed_market", True)


def enrich_market(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Enriched market layer plus its two congestion reports (one-file CSV each)."""
    path = parquet_sink(layers.enriched_market(spark, data_dir), os.path.join(out_dir, "enriched_market"))
    enriched = spark.read.parquet(path)
    csv_report_sink(R.congestion_distribution(enriched), os.path.join(out_dir, "congestion_distribution"))
    csv_report_sink(R.fees_by_congestion(enriched), os.path.join(out_dir, "fees_by_congestion"))
    publish(spark, "enriched_market", path)
    return enriched


def build_final_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write ``final_features`` (Parquet) and its 1,000-row inspection slice (one CSV)."""
    path = parquet_sink(layers.features(spark, data_dir), os.path.join(out_dir, "final_features"))
    written = spark.read.parquet(path)
    csv_report_sink(R.final_features_sample(written), os.path.join(out_dir, "final_features_sample"))
    publish(spark, "final_features", path)
    return written


def final_features_sample(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The 1,000-row inspection slice of the feature table, also as one CSV file."""
    return _write_reports(spark, out_dir, {"final_features_sample": R.final_features_sample(layers.features(spark, data_dir))})[
        "final_features_sample"
    ]


def _write_reports(spark: SparkSession, out_dir: str, named: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Compute each report once, as one Parquet file, and copy that to one CSV file.

    Reports have few rows. Each reads only its own columns of the raw tables.
    """
    written = {}
    for name, df in named.items():
        path = parquet_sink(df.coalesce(1), os.path.join(out_dir, "reports_parquet", name))
        written[name] = spark.read.parquet(path)
        csv_report_sink(written[name], os.path.join(out_dir, "reports", name))
    return written


def lateness_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    features = layers.features(spark, data_dir)
    named = {
        "rain_impact": R.rain_impact(features),
        "compound_risk": R.compound_risk(features),
        "late_hotspots": R.late_hotspots(features),
    }
    written = _write_reports(spark, out_dir, named)
    return written["compound_risk"].orderBy(F.desc("late_probability_pct"), "risk_segment")


def income_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    features = layers.features(spark, data_dir)
    named = {
        "income_penalty": R.income_penalty(features),
        "pricing_what_if": R.pricing_what_if(features),
    }
    written = _write_reports(spark, out_dir, named)
    return written["income_penalty"].orderBy(F.desc("income_per_min_raw"), "context_segment")


def route_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    features = layers.features(spark, data_dir)
    named = {
        "route_summary": R.route_summary(features),
        "route_distance": R.route_distance(features),
        "route_duration": R.route_duration(features),
        "route_efficiency": R.route_efficiency(features),
        "severity_correlation": R.severity_correlation(features),
    }
    written = _write_reports(spark, out_dir, named)
    return written["route_summary"].orderBy(F.desc("avg_efficiency"), "context_segment")


def upsert_final_features(spark: SparkSession, data_dir: str, table_root: str) -> DataFrame:
    """Merge the deliveries into the ``final_features`` stored at ``table_root``, half-year by half-year.

    Each half-year is a range of creation times, so a merge reads only the parts of
    the deliveries that hold it. Returns the stored table.
    """
    deliveries = layers.raw(spark, data_dir, "deliveries")
    weather = layers.processed_weather(spark, data_dir)
    flood = layers.cleaned_flood(spark, data_dir)
    market = layers.processed_market(spark, data_dir)
    created = F.col("createdAt")
    half = lambda time: F.year(time) * 2 + F.when(F.month(time) > 6, 1).otherwise(0)
    start = lambda number: F.lit(f"{number // 2}-{'07' if number % 2 else '01'}-01").cast("timestamp")
    span = deliveries.agg(half(F.min(created)).alias("first"), half(F.max(created)).alias("last"), F.count_if(created.isNull()).alias("undated")).first()
    batches = [created.isNull()] if span["undated"] else []
    if span["first"] is not None:
        batches += [(created >= start(n)) & (created < start(n + 1)) for n in range(span["first"], span["last"] + 1)]
    table = PartitionedSnapshotTable(spark, table_root)
    for batch in batches:
        merge_batch(table, deliveries.where(batch), weather, flood, market)
    return table.read()
