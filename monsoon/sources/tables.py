"""Readers for the raw feeds, stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "deliveries",
    "weather_hourly",
    "market_snapshots",
    "flood_points",
    "road_edges",
    "flood_reports",
    "order_messages",
    "weather_readings",
    "weather_responses",
    "order_files",
    "eta_submissions",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` (Parquet keeps its own schema)."""
    return spark.read.parquet(table_path(data_dir, name))
