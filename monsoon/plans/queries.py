"""One callable per named query: ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of raw Parquet tables. Queries that only read return a
lazy DataFrame; queries that are jobs (they write layers, reports or models)
run against a fresh folder under the session's shared folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import os

from monsoon import config
from monsoon.operators import detours, feeds, flood as fl, impact, quality as Q, reports as R, routes, workdays
from monsoon.plans import batch_jobs, daily, layers
from monsoon.sources.current import publish
from monsoon.schemas import CSV_FEEDS
from monsoon.sources.files import csv_feed_sink, csv_report_sink, parquet_sink


# Processed layers and the jobs that write them.

def process_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.process_weather(spark, data_dir, config.run_dir(spark, "process_weather"))


def process_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.process_orders(spark, data_dir, config.run_dir(spark, "process_orders"))


def process_flood(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.process_flood(spark, data_dir, config.run_dir(spark, "process_flood"))


def process_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.process_market(spark, data_dir, config.run_dir(spark, "process_market"))


def enrich_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.enrich_market(spark, data_dir, config.run_dir(spark, "enrich_market"))


def build_final_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.build_final_features(spark, data_dir, config.run_dir(spark, "final_features"))


def final_features_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.final_features_sample(spark, data_dir, config.run_dir(spark, "final_features_sample"))


def lateness_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.lateness_reports(spark, data_dir, config.run_dir(spark, "lateness_reports"))


def income_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.income_reports(spark, data_dir, config.run_dir(spark, "income_reports"))


def route_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.route_reports(spark, data_dir, config.run_dir(spark, "route_reports"))


# Flood roll-ups.

def flood_by_point_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.flood_point_hour(spark, data_dir)


def flood_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.flood_hourly(spark, data_dir)


def flood_hotspots_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flood_hotspots_by_district(layers.cleaned_flood(spark, data_dir))


def flood_report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flood_report_rejects(layers.raw(spark, data_dir, "flood_reports"))


# Reports over final_features.

def _over_features(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(layers.features(spark, data_dir))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


rain_impact = _over_features(R.rain_impact)
compound_risk = _over_features(R.compound_risk)
late_hotspots = _over_features(R.late_hotspots)
income_penalty = _over_features(R.income_penalty)
pricing_what_if = _over_features(R.pricing_what_if)
route_summary = _over_features(R.route_summary)
route_distance = _over_features(R.route_distance)
route_duration = _over_features(R.route_duration)
route_efficiency = _over_features(R.route_efficiency)
severity_correlation = _over_features(R.severity_correlation)
delay_quantiles_by_segment = _over_features(R.delay_quantiles_by_segment)
shipper_income_by_context = _over_features(R.shipper_income_by_context)
monthly_lateness_trend = _over_features(R.monthly_lateness_trend)
income_per_km_by_context = _over_features(R.income_per_km_by_context)
detour_index_by_context = _over_features(R.detour_index_by_context)
top_late_shippers = _over_features(R.top_late_shippers)
segment_definition_crosstab = _over_features(R.segment_definition_crosstab)
sla_compliance_by_segment = _over_features(R.sla_compliance_by_segment)
peak_hour_delay = _over_features(R.peak_hour_delay)
cancellation_by_context = _over_features(R.cancellation_by_context)
rainy_day_incentives = _over_features(R.rainy_day_incentives)


def congestion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.congestion_distribution(layers.enriched_market(spark, data_dir))


def fees_by_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fees_by_congestion(layers.enriched_market(spark, data_dir))


def approx_active_shippers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.active_shippers_by_day(layers.processed_orders(spark, data_dir))


# Data quality and context.

def hourly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.hourly_context(
        layers.processed_weather(spark, data_dir),
        layers.flood_hourly(spark, data_dir),
        layers.processed_market(spark, data_dir),
    )


def orders_without_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orders_without_context(
        layers.processed_orders(spark, data_dir),
        layers.processed_weather(spark, data_dir),
        layers.processed_market(spark, data_dir),
    )


def duplicate_context_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_context_hours(
        layers.processed_weather(spark, data_dir), layers.processed_market(spark, data_dir)
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows per (id, problem), written to a table and read back."""
    out = config.run_dir(spark, "validate_orders")
    path = parquet_sink(Q.validate_orders(layers.raw(spark, data_dir, "deliveries")), os.path.join(out, "quarantine"))
    quarantine = spark.read.parquet(path)
    csv_report_sink(Q.problem_counts(quarantine), os.path.join(out, "problem_counts"))
    return quarantine


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.layer_row_counts(
        {
            "processed_weather": layers.processed_weather(spark, data_dir),
            "processed_orders": layers.processed_orders(spark, data_dir),
            "cleaned_flood": layers.cleaned_flood(spark, data_dir),
            "flood_point_hour": layers.flood_point_hour(spark, data_dir),
            "processed_market": layers.processed_market(spark, data_dir),
            "enriched_market": layers.enriched_market(spark, data_dir),
            "final_features": layers.features(spark, data_dir),
        }
    )


def flood_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.flood_catalog_profile(layers.raw(spark, data_dir, "flood_points"))


# Serving feeds.

def eta_delta_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.eta_delta_feed(layers.raw(spark, data_dir, "eta_submissions"))


def flatten_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.flatten_weather_responses(layers.raw(spark, data_dir, "weather_responses"))


def upsert_final_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into the table at ``monsoon.features.root``; without that setting, into a new one."""
    root = spark.conf.get("monsoon.features.root", None) or config.run_dir(spark, "final_features_table")
    return batch_jobs.upsert_final_features(spark, data_dir, root)


# Composite scores and the flood heat map.

def weather_impact_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.weather_impact_score(hourly_context(spark, data_dir))


def estimated_driver_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.estimated_driver_income(layers.features(spark, data_dir))


def live_flood_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heat map over all flood reports (the state a live run reaches once every hour closed)."""
    catalog = Q.check_catalog_shape(layers.raw(spark, data_dir, "flood_points"))
    return fl.flood_heatmap(layers.cleaned_flood(spark, data_dir), catalog)


def flood_prone_area_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express lateness inside versus outside map cells with flood-prone catalog points."""
    catalog = Q.check_catalog_shape(layers.raw(spark, data_dir, "flood_points"))
    return R.flood_prone_area_lateness(layers.features(spark, data_dir), fl.catalog_cells(catalog))


def driver_workdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, time on the road and income per driver and local day."""
    return workdays.driver_workdays(
        layers.processed_orders(spark, data_dir), layers.flood_hourly(spark, data_dir), hourly_context(spark, data_dir)
    )


# Orders and floods on the map.

def local_flood_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express lateness with a flood near the order's sender or receiver, elsewhere in the city, or nowhere."""
    return routes.local_flood_lateness(layers.features(spark, data_dir), layers.cleaned_flood(spark, data_dir))


def flood_aware_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery's shortest way over the roads, and the one around the streets flooded in its hour."""
    catalog = Q.check_catalog_shape(layers.raw(spark, data_dir, "flood_points"))
    orders, edges = layers.processed_orders(spark, data_dir), layers.raw(spark, data_dir, "road_edges")
    return detours.flood_aware_routes(orders, layers.cleaned_flood(spark, data_dir), catalog, edges)


def route_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel time per pair of city areas and context, stored for look-ups of one pair (``routes.routes_between``)."""
    path = routes.store_route_features(routes.route_features(layers.features(spark, data_dir)), config.run_dir(spark, "route_features"))
    publish(spark, "route_features", path)
    return spark.read.parquet(path).drop("shelves", "shelf")


def run_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables as CSV feeds and run the daily batch on those; one row per number of its reports."""
    out = config.run_dir(spark, "daily_batch")
    for feed in CSV_FEEDS:
        csv_feed_sink(layers.raw(spark, data_dir, feed), os.path.join(out, "feeds", feed), feed)
    return daily.run_daily_batch(spark, os.path.join(out, "feeds"), out)
