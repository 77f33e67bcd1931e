"""Driver days against orders worked out by hand, and the late-arrival model on held-out orders."""

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from monsoon.operators import late_risk, workdays
from monsoon.plans import layers


def at(day, hour, minute=0):
    return dt.datetime(2024, 5, day, hour, minute, tzinfo=dt.timezone.utc)


def test_simultaneous_orders_and_midnight(spark):
    # Made-up orders, already in local time.
    rows = [
        ("a", at(1, 22, 30), at(2, 0), "x"),  # delivered at midnight: no time on the second day
        ("b", at(1, 22), at(1, 23), "x"),
        ("c", at(1, 9), at(1, 10), "x"),
        ("c", at(1, 9), at(1, 10), "x"),  # repeated
        ("c", at(1, 5), at(1, 6), "x"),  # an older delivery of the same id
        ("d", at(1, 9), at(3, 9), "x"),  # too long
        ("e", at(1, 9), None, "y"),
        ("f", at(1, 9), at(1, 10), None),
    ]
    orders = spark.createDataFrame(rows, "id string, createdAt timestamp, deliveredAt timestamp, shipper string")
    orders = orders.withColumn("hour_timestamp", F.date_trunc("hour", "createdAt"))
    flood = spark.createDataFrame([(at(1, 23), 1), (at(1, 9), 0)], "hour_timestamp timestamp, has_flood int")
    context = spark.createDataFrame([(at(1, 22), 600.0), (at(1, 9), None)], "hour_timestamp timestamp, delivery_fee_avg_vnd double")
    found = {r.work_date.day: tuple(r)[2:] for r in workdays.driver_workdays(orders, flood, context).collect()}
    assert found == {1: (2, 180.0, 60.0, 600.0, 600 / 180), 2: (1, 0.0, 0.0, 600.0, None)}


def test_late_risk_ignores_the_outcome_and_needs_no_orders(spark, odd):
    features = layers.features(spark, odd)
    rows = late_risk.express_rows(features)
    model = late_risk.fit(rows.limit(0))
    assert {r.late_probability for r in late_risk.late_probabilities(model, rows).collect()} == {0.5}
    model = late_risk.fit(rows)
    changed = features.withColumn("deliveredAt", F.lit(None).cast("timestamp")).withColumn("orderStatus", F.lit("returned"))
    scores = lambda df: sorted(tuple(r) for r in late_risk.late_probabilities(model, late_risk.express_rows(df)).collect())
    assert scores(features) == scores(changed)
