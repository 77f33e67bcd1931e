"""Lazy builders of every processed layer from a folder of raw tables.

Nothing here runs a Spark job (except the checked broadcast of the hourly
context inside ``features``); each builder returns a DataFrame whose plan
starts at the raw Parquet scans, so Catalyst prunes columns and pushes filters
from whatever report is computed on top down to those scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monsoon import config
from monsoon.operators import clean, features as feat, flood as fl
from monsoon.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    config.configure(spark)
    return read_table(spark, data_dir, name)


def processed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_weather(raw(spark, data_dir, "weather_hourly"))


def processed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_orders(raw(spark, data_dir, "deliveries"))


def cleaned_flood(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_flood(raw(spark, data_dir, "flood_reports"))


def flood_point_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flood_by_point_hour(cleaned_flood(spark, data_dir))


def flood_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flood_by_hour(cleaned_flood(spark, data_dir))


def processed_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_market(raw(spark, data_dir, "market_snapshots"))


def enriched_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.enrich_market(raw(spark, data_dir, "market_snapshots"))


def features(spark: SparkSession, data_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """``final_features`` for the raw tables in ``data_dir`` (or for given cleaned orders)."""
    return feat.final_features(
        orders if orders is not None else processed_orders(spark, data_dir),
        processed_weather(spark, data_dir),
        cleaned_flood(spark, data_dir),
        processed_market(spark, data_dir),
    )
