"""Business rules on small hand-written rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monsoon.functions import labels as L
from monsoon.functions import timeparse as tp
from monsoon.functions.numeric import haversine_m, pearson, round_half_up
from monsoon.operators import clean


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr).collect()]


def test_flexible_utc_text(spark):
    # Made-up timestamp texts; several are malformed on purpose.
    got = one_col(
        spark,
        ["2024-01-06 17:00:00", "2024-01-06T17:00:00Z", "2024-01-06 17:00", "06/01/2024 17:00:00",
         "", None, "unknown", "2024-02-30 10:00:00", " 2024-01-06 17:00:00"],
        "string",
        tp.to_local(tp.parse_utc_text("v")),
    )
    local = dt.datetime(2024, 1, 7, 0, 0)
    assert got == [local, local, local, None, None, None, None, None, None]


def test_strict_utc_text(spark):
    # Made-up texts: one exact, one without seconds, one with a zone suffix.
    got = one_col(spark, ["2024-01-06 17:00:00", "2024-01-06 17:00", "2023-04-16 08:30:00+07"], "string",
                  tp.parse_strict_utc_text("v"))
    assert got == [dt.datetime(2024, 1, 6, 17, 0), None, None]


def test_hour_keys(spark):
    ts = [dt.datetime(2024, 1, 1, 10, 29, 59), dt.datetime(2024, 1, 1, 10, 30, 0)]
    assert one_col(spark, ts, "timestamp", tp.hour_key("v")) == [dt.datetime(2024, 1, 1, 10)] * 2
    assert one_col(spark, ts, "timestamp", tp.nearest_hour_key("v")) == [
        dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)]


def test_condition_labels(spark):
    assert one_col(spark, [1, 27, 28, None, 0], "int", L.condition_label("v")) == [
        "Clear", "Storm", "Unknown", "Unknown", "Unknown"]


def test_heavy_rain_flag(spark):
    df = spark.createDataFrame([(5.0, 1), (5.1, 1), (0.0, 7), (0.0, 25), (None, None)], "p double, c int")
    assert [r[0] for r in df.select(L.heavy_rain_flag("p", "c")).collect()] == [0, 1, 1, 0, 0]


def test_flood_filters(spark):
    # Made-up flood reports at the box edges, with odd source spellings.
    rows = [
        ("a", 10.4, 106.5, None, "iot"), ("b", 11.2, 106.5, True, None), ("c", 10.39, 106.5, True, "iot"),
        ("d", None, 106.5, True, "iot"), ("e", 10.8, 106.5, False, "news"), ("f", 10.8, 106.5, None, "news"),
        ("g", 10.8, 106.5, None, "IoT"), ("h", 10.8, 106.5, None, " station"),
    ]
    df = spark.createDataFrame(rows, "flood_id string, lat double, lng double, verified boolean, source string")
    kept = [r.flood_id for r in df.filter(clean.in_city() & clean.trusted_report()).collect()]
    assert kept == ["a", "b"]


def test_congestion_and_fees(spark):
    idx = [1.99, 2.0, 4.0, 6.0, 8.0, None]
    assert one_col(spark, idx, "double", L.congestion_level("v")) == [
        "free_flow", "normal", "congested", "heavy", "gridlock", "gridlock"]
    # A made-up market snapshot with no congestion index and rain.
    raw = spark.createDataFrame(
        [("2024-01-01 00:00:00", 21000, None, 20.0, 20000, 100.0, 1, 1, 1, 1, 2)],
        "timestamp string, fuel_price_vnd_liter long, traffic_congestion_index double, avg_vehicle_speed_kmh double, "
        "delivery_fee_avg_vnd long, freight_cost_index double, rice_price_vnd_kg long, veg_price_vnd_kg long, "
        "active_delivery_vehicles int, rain_flag int, road_incidents int",
    )
    row = clean.enrich_market(raw).first()
    assert row.adjusted_delivery_fee_vnd == 36000.0
    assert row.fuel_cost_per_km_vnd == 420.0
    assert row.market_pressure_index is None


def test_rain_levels_and_peak_and_stream_context(spark):
    assert one_col(spark, [None, 0.0, 2.49, 2.5, 7.5], "double", L.rain_level("v")) == [
        "no_rain", "no_rain", "light", "moderate", "heavy"]
    assert one_col(spark, [6, 7, 9, 10, 15, 16, 19, 20], "int", L.peak_hour_flag("v")) == [0, 1, 1, 0, 0, 1, 1, 0]
    assert one_col(spark, [10.0, 10.1, None], "double", L.stream_context("v")) == ["normal", "rain", "normal"]


def test_segmentations_disagree_as_designed(spark):
    # Made-up hours: a flood with light rain, and a dry thunderstorm hour.
    rows = [(1, 1.0, 1, "Light Rain"), (0, 1.0, 0, "Thunderstorm")]
    df = spark.createDataFrame(rows, "has_flood int, prcp_mm double, is_heavy_rain int, condition_label string")
    got = df.select(L.risk_segment(), L.economic_context(), L.spatial_context()).collect()
    assert tuple(got[0]) == ("STRESS_Flood_Only", "rain_flood", "flood_only")
    assert tuple(got[1]) == ("NORMAL", "normal", "rain_only")


def test_sla_flag(spark):
    rows = [("3h", 240.0), ("3h", 240.01), ("5h", 360.0), ("5h", None), ("luu_kho", 10.0)]
    df = spark.createDataFrame(rows, "serviceType string, actual_duration_min double")
    assert [r[0] for r in df.select(L.sla_flag()).collect()] == [1, 0, 1, 0, 0]


def test_round_half_up_on_decimal_value(spark):
    df = spark.createDataFrame([(109.29,), (109.30,)], "v double")
    assert df.agg(round_half_up(F.avg("v"), 2)).first()[0] == 109.3
    assert one_col(spark, [-2.5, 2.5, 0.125], "double", round_half_up("v", 0)) == [-3.0, 3.0, 0.0]


def test_correlation_degenerate_cases(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("x", "y")).first()[0] is None
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(pearson("x", "y")).first()[0] is None
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)], "x double, y double")
    assert line.agg(pearson("x", "y")).first()[0] == pytest.approx(0.9986, abs=1e-3)


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(10.0, 106.0, 11.0, 106.0), (10.0, 106.0, 10.0, 106.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111_195, rel=1e-3)
    assert got[1] == 0.0


def test_catalog_shape_is_enforced(spark, small):
    from monsoon.operators.quality import CatalogShapeError, flood_catalog_profile
    from monsoon.plans import layers

    catalog = layers.raw(spark, small, "flood_points")
    assert flood_catalog_profile(catalog).count() > 0
    with pytest.raises(CatalogShapeError):
        flood_catalog_profile(catalog.limit(158))
    with pytest.raises(CatalogShapeError):
        flood_catalog_profile(catalog.drop("district"))


def test_row_fingerprint_tells_null_positions_apart(spark):
    from monsoon.operators.quality import row_fingerprint

    # Made-up address pairs: the same text in swapped columns next to a NULL.
    rows = [("x", None), (None, "x"), ("x", None), (None, None)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(row_fingerprint(["a", "b"])).collect()]
    assert got[0] == got[2]
    assert len({got[0], got[1], got[3]}) == 3
