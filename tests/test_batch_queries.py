"""Each batch query against its DuckDB statement, on the small and medium tables."""

import pytest

from duck import assert_matches
from monsoon.plans import expected_sql as X
from monsoon.plans import queries as Q

CASES = [
    ("process_weather", X.PROCESS_WEATHER_SQL, False),
    ("process_orders", X.PROCESS_ORDERS_SQL, False),
    ("process_flood", X.PROCESS_FLOOD_SQL, False),
    ("process_market", X.PROCESS_MARKET_SQL, False),
    ("enrich_market", X.ENRICH_MARKET_SQL, False),
    ("flood_by_point_hour", X.FLOOD_BY_POINT_HOUR_SQL, False),
    ("flood_by_hour", X.FLOOD_BY_HOUR_SQL, False),
    ("build_final_features", X.FINAL_FEATURES_SQL, False),
    ("rain_impact", X.RAIN_IMPACT_SQL, True),
    ("compound_risk", X.COMPOUND_RISK_SQL, True),
    ("late_hotspots", X.LATE_HOTSPOTS_SQL, True),
    ("lateness_reports", X.COMPOUND_RISK_SQL, True),
    ("income_penalty", X.INCOME_PENALTY_SQL, True),
    ("income_reports", X.INCOME_PENALTY_SQL, True),
    ("pricing_what_if", X.PRICING_WHAT_IF_SQL, False),
    ("route_summary", X.ROUTE_SUMMARY_SQL, True),
    ("route_reports", X.ROUTE_SUMMARY_SQL, True),
    ("route_distance", X.ROUTE_DISTANCE_SQL, False),
    ("route_duration", X.ROUTE_DURATION_SQL, False),
    ("route_efficiency", X.ROUTE_EFFICIENCY_SQL, False),
    ("severity_correlation", X.SEVERITY_CORRELATION_SQL, False),
    ("congestion_distribution", X.CONGESTION_DISTRIBUTION_SQL, True),
    ("fees_by_congestion", X.FEES_BY_CONGESTION_SQL, True),
    ("final_features_sample", X.FINAL_FEATURES_SAMPLE_SQL, True),
    ("approx_active_shippers_by_day", X.APPROX_ACTIVE_SHIPPERS_BY_DAY_SQL, False),
    ("shipper_income_by_context", X.SHIPPER_INCOME_BY_CONTEXT_SQL, False),
    ("monthly_lateness_trend", X.MONTHLY_LATENESS_TREND_SQL, False),
    ("income_per_km_by_context", X.INCOME_PER_KM_BY_CONTEXT_SQL, False),
    ("detour_index_by_context", X.DETOUR_INDEX_BY_CONTEXT_SQL, False),
    ("top_late_shippers", X.TOP_LATE_SHIPPERS_SQL, True),
    ("segment_definition_crosstab", X.SEGMENT_DEFINITION_CROSSTAB_SQL, False),
    ("sla_compliance_by_segment", X.SLA_COMPLIANCE_BY_SEGMENT_SQL, False),
    ("peak_hour_delay", X.PEAK_HOUR_DELAY_SQL, False),
    ("flood_hotspots_by_district", X.FLOOD_HOTSPOTS_BY_DISTRICT_SQL, False),
    ("flood_report_rejects", X.FLOOD_REPORT_REJECTS_SQL, False),
    ("hourly_context", X.HOURLY_CONTEXT_SQL, False),
    ("orders_without_context", X.ORDERS_WITHOUT_CONTEXT_SQL, False),
    ("duplicate_context_hours", X.DUPLICATE_CONTEXT_HOURS_SQL, False),
    ("layer_row_counts", X.LAYER_ROW_COUNTS_SQL, False),
    ("validate_orders", X.VALIDATE_ORDERS_SQL, False),
    ("flood_catalog_profile", X.FLOOD_CATALOG_PROFILE_SQL, False),
    ("eta_delta_feed", X.ETA_DELTA_FEED_SQL, True),
    ("flatten_weather_responses", X.FLATTEN_WEATHER_RESPONSES_SQL, False),
    ("flood_prone_area_lateness", X.FLOOD_PRONE_AREA_LATENESS_SQL, False),
    ("weather_impact_score", X.WEATHER_IMPACT_SCORE_SQL, False),
    ("estimated_driver_income", X.ESTIMATED_DRIVER_INCOME_SQL, False),
    ("cancellation_by_context", X.CANCELLATION_BY_CONTEXT_SQL, False),
    ("rainy_day_incentives", X.RAINY_DAY_INCENTIVES_SQL, False),
    ("local_flood_lateness", X.LOCAL_FLOOD_LATENESS_SQL, False),
    ("route_feature_store", X.ROUTE_FEATURE_STORE_SQL, False),
    ("driver_workdays", X.DRIVER_WORKDAYS_SQL, False),
    ("live_flood_heatmap", X.LIVE_FLOOD_HEATMAP_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_small(spark, small, name, sql, ordered):
    assert_matches(getattr(Q, name)(spark, small), small, sql, ordered=ordered)


MEDIUM = ["build_final_features", "compound_risk", "income_penalty", "route_summary", "validate_orders",
          "flatten_weather_responses", "shipper_income_by_context", "hourly_context",
          "local_flood_lateness", "route_feature_store", "driver_workdays"]


@pytest.mark.parametrize("name", MEDIUM)
def test_medium(spark, medium, name):
    sql, ordered = {c[0]: (c[1], c[2]) for c in CASES}[name]
    assert_matches(getattr(Q, name)(spark, medium), medium, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd, name, sql, ordered):
    assert_matches(getattr(Q, name)(spark, odd), odd, sql, ordered=ordered)
