"""The daily run from CSV feeds: awkward text, equal reports, and which run is current."""

import datetime
import os

import pytest

from monsoon.plans import daily, queries
from monsoon.sources.current import current_layer
from monsoon.sources.files import csv_feed, csv_feed_sink


def test_awkward_text_survives_the_feed(spark, tmp_path):
    """Made-up values that CSV files tend to lose."""
    texts = ["", None, " ", " a ", "a,b", 'say "hi"', '"', '""', "\\", "\\N", 'a\\"b', "line\nbreak", "crlf\r\nend\r", "\ttab", "Đường số 7", "#x", "null", "'", "a\n\n\"b\",\\"]
    time = datetime.datetime(2024, 1, 2, 3, 4, 5, 678901, tzinfo=datetime.timezone.utc)
    rows = [(f"{i}", time, None, None, t, t, t, t, 1e-7, 0.1 + 0.2, t, None, -0.0, 1e300, t, 3.0, t, t) for i, t in enumerate(texts)]
    columns = "id string, createdAt timestamp, deliveredAt timestamp, expectedDeliveryTime timestamp, mdh string, package_name string, orderStatus string, senderAddress string, senderLat double, senderLng double, receiverAddress string, receiverLat double, receiverLng double, shippingDistance double, shipper string, weight double, serviceType string, image string"
    df = spark.createDataFrame(rows, columns)
    path = csv_feed_sink(df, str(tmp_path / "feed"), "deliveries")
    assert sorted(csv_feed(spark, path, "deliveries").collect(), key=lambda r: int(r.id)) == df.collect()


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_daily_reports_equal_those_on_the_tables(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    found = {(r.report, r.segment, r.measure): r.value for r in queries.run_daily_batch(spark, data_dir).collect()}
    expected = {}
    for name, (_, keys) in daily.REPORTS.items():
        report = getattr(queries, name)(spark, data_dir)
        for row in report.collect():
            segment = "/".join(row[k] for k in keys)
            expected |= {(name, segment, c): None if row[c] is None else float(row[c]) for c in report.columns if c not in keys}
    assert found.keys() == expected.keys()
    assert all(found[k] == expected[k] or found[k] == pytest.approx(expected[k]) for k in expected)
    assert current_layer(spark, "route_summary").count() == len({k[1] for k in expected if k[0] == "route_summary"})


def test_a_failed_run_leaves_the_last_one_current(spark, small, tmp_path, monkeypatch):
    queries.run_daily_batch(spark, small)
    names = [*daily.LAYERS, "final_features", *daily.REPORTS]
    before = {name: current_layer(spark, name).inputFiles() for name in names}

    def fail(features):
        raise RuntimeError("report failed")

    monkeypatch.setitem(daily.REPORTS, "severity_correlation", (fail, ()))
    with pytest.raises(RuntimeError, match="report failed"):
        queries.run_daily_batch(spark, small)
    assert {name: current_layer(spark, name).inputFiles() for name in names} == before
    folders = {os.path.dirname(os.path.dirname(f)).split("/reports_parquet")[0] for files in before.values() for f in files}
    assert len(folders) == 1
