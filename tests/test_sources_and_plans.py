"""CSV feeds, SQL views and the shape of the physical plans."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from monsoon.operators import reports as R
from monsoon.operators import views
from monsoon.plans import layers
from monsoon.plans import queries as Q
from monsoon.sources.current import current_layer
from monsoon.sources.files import csv_feed, csv_part_file, csv_report_sink

# Income per minute, time and traffic by economic context (as reports.income_penalty).
INCOME_PENALTY_SQL = f"""
SELECT context_segment,
       count(*) AS order_volume,
       CAST(round(CAST(avg(actual_duration_min) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_time_mins,
       CAST(round(CAST(avg(try_divide(delivery_fee_avg_vnd, actual_duration_min)) AS DECIMAL(38,10)), 2) AS DOUBLE)
         AS income_per_min_raw,
       CAST(round(CAST(avg(traffic_congestion_index) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_traffic
FROM {views.OPERATIONS_VIEW}
GROUP BY context_segment
ORDER BY income_per_min_raw DESC, context_segment
"""

# Route measures over positive durations by spatial context (as reports.route_summary).
ROUTE_SUMMARY_SQL = f"""
SELECT context_segment,
       count(*) AS volume,
       CAST(round(CAST(avg(shippingDistance) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_distance_km,
       CAST(round(CAST(avg(actual_duration_min) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_duration_min,
       CAST(round(CAST(avg(shippingDistance / actual_duration_min) AS DECIMAL(38,10)), 4) AS DOUBLE) AS avg_efficiency,
       CAST(round(CAST(avg(traffic_congestion_index) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_traffic
FROM {views.SPATIAL_VIEW}
WHERE actual_duration_min > 0
GROUP BY context_segment
ORDER BY avg_efficiency DESC, context_segment
"""


def test_csv_feed_binds_by_position_and_nulls_bad_cells(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "weather.csv")
    with open(path, "w") as out:
        # Made-up feed rows; the header names are shuffled on purpose.
        out.write("coco,temp,rhum,prcp,wdir,wspd,cldc,pres,timestamp\n")
        out.write("2024-01-01 00:00:00,25.5,80,1.5,90,3.2,4,1010.0,7\n")
        out.write("2024-01-01 01:00:00,26.0,3.0,,90,3.2,4,1010.0,27\n")
    rows = csv_feed(spark, path, "weather_hourly").collect()
    assert rows[0].temp == 25.5 and rows[0].coco == 7
    assert rows[1].rhum is None and rows[1].prcp is None and rows[1].coco == 27


def test_one_file_report_round_trip(spark, small):
    report = Q.compound_risk(spark, small)
    out = tempfile.mkdtemp(prefix="report-")
    csv_report_sink(report, os.path.join(out, "compound_risk"))
    part = csv_part_file(os.path.join(out, "compound_risk"))
    assert part is not None
    back = spark.read.option("header", "true").schema(report.schema).csv(part)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))


def test_sql_views_give_the_same_reports(spark, small):
    features = layers.features(spark, small)
    a = views.sql_report(spark, features, INCOME_PENALTY_SQL).collect()
    assert a == R.income_penalty(features).collect()
    b = views.sql_report(spark, features, ROUTE_SUMMARY_SQL).collect()
    assert b == R.route_summary(features).collect()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_join_broadcasts_context_and_prunes_orders(spark, small):
    df = Q.compound_risk(spark, small)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin LeftOuter" not in plan
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    scan = formatted[formatted.index("deliveries.parquet"):]
    scan = scan[: scan.index("\n\n")]
    assert "In(serviceType, [3h,5h])" in scan
    assert "shipper" not in scan.split("ReadSchema")[1]


def test_no_python_evaluation_anywhere(spark, small):
    for name in ("compound_risk", "route_summary", "shipper_income_by_context", "delay_quantiles_by_segment",
                 "validate_orders", "flatten_weather_responses", "hourly_context", "estimated_driver_income"):
        plan = _plan(getattr(Q, name)(spark, small))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_context_is_rebuilt_when_an_input_file_changes(spark, small):
    import shutil

    from monsoon.operators import clean
    from monsoon.operators.features import checked_context

    folder = tempfile.mkdtemp(prefix="raw-")
    for name in ("weather_hourly", "flood_reports", "market_snapshots"):
        shutil.copyfile(os.path.join(small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))

    def build():
        w = clean.clean_weather(spark.read.parquet(os.path.join(folder, "weather_hourly.parquet")))
        f = clean.clean_flood(spark.read.parquet(os.path.join(folder, "flood_reports.parquet")))
        m = clean.clean_market(spark.read.parquet(os.path.join(folder, "market_snapshots.parquet")))
        return checked_context(w, f, m, 500_000)

    first = build()
    assert build() is first
    n = first.count()
    # Replace the weather file with only its first 100 rows.
    import pyarrow.parquet as pq

    part = pq.read_table(os.path.join(small, "weather_hourly.parquet")).slice(0, 100)
    pq.write_table(part, os.path.join(folder, "weather_hourly.parquet"))
    second = build()
    assert second is not first and second.count() < n


def test_report_jobs_write_every_report_once_and_fail_with_it(spark, small, monkeypatch):
    from monsoon.plans import batch_jobs

    out = tempfile.mkdtemp(prefix="reports-")
    batch_jobs.lateness_reports(spark, small, out)
    names = {"rain_impact", "compound_risk", "late_hotspots"}
    assert set(os.listdir(out)) == {"reports", "reports_parquet"}
    assert set(os.listdir(os.path.join(out, "reports"))) == set(os.listdir(os.path.join(out, "reports_parquet"))) == names
    for name in names:
        stored = spark.read.parquet(os.path.join(out, "reports_parquet", name))
        csv = spark.read.option("header", "true").schema(stored.schema).csv(csv_part_file(os.path.join(out, "reports", name)))
        assert csv.collect() == stored.collect() == getattr(Q, name)(spark, small).collect()

    failing = lambda features: R.rain_impact(features).withColumn("made_up", F.raise_error(F.lit("report failed")))
    monkeypatch.setattr(batch_jobs.R, "late_hotspots", failing)
    with pytest.raises(Exception, match="report failed"):
        batch_jobs.lateness_reports(spark, small, tempfile.mkdtemp(prefix="reports-"))


def test_inspection_slice_is_also_one_csv_file(spark, small):
    from monsoon.plans import batch_jobs

    out = tempfile.mkdtemp(prefix="slice-")
    rows = batch_jobs.final_features_sample(spark, small, out)
    csv = csv_part_file(os.path.join(out, "reports", "final_features_sample"))
    assert spark.read.option("header", "true").csv(csv).columns == rows.columns
    assert [r.id for r in spark.read.option("header", "true").csv(csv).collect()] == [r.id for r in rows.collect()]


def test_newest_finished_run_is_current(spark, small):
    first = Q.process_weather(spark, small)
    assert sorted(current_layer(spark, "processed_weather").inputFiles()) == sorted(first.inputFiles())
    second = Q.process_weather(spark, small)
    assert sorted(current_layer(spark, "processed_weather").inputFiles()) == sorted(second.inputFiles())
    with pytest.raises(LookupError):
        current_layer(spark, "a layer that no run wrote")
