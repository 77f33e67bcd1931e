"""Streaming behaviour: restarts, watermark eviction, late data and stream-batch agreement."""

import datetime
import hashlib
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from monsoon.streaming import ingest


def split_topic(src_dir, table, out_dir, bounds, first, last):
    """Copy the recorded topic rows arriving in [bounds[first], bounds[last]) into one file per slice."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    ts = data.column("kafka_timestamp")
    for k in range(first, last):
        lo, hi = bounds[k], bounds[k + 1]
        mask = pc.and_(pc.greater_equal(ts, lo), pc.less(ts, hi))
        path = os.path.join(out_dir, f"{table}-{k:03d}.parquet")
        pq.write_table(data.filter(mask), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def time_bounds(src_dir, parts):
    ts = pq.read_table(os.path.join(src_dir, "order_messages.parquet")).column("kafka_timestamp")
    lo, hi = pc.min(ts).as_py(), pc.max(ts).as_py()
    step = (hi - lo) / parts
    bounds = [lo + step * k for k in range(parts)]
    return bounds + [hi + step]


def rows_path(rows, name):
    return next(r.file_path for r in rows.values() if r.file_path.endswith("/" + name))


def test_earliest_message_wins_whenever_it_arrives(spark):
    """Made-up messages: one order comes back with a new date, then its first message arrives last."""
    def message(number, minute, created):
        value = f'{{"order_id": "A", "createdAt": "2025-01-{created:02d}T08:00:00+00:00", "distance_km": {number}.0}}'
        return (number, "orders", 0, number, datetime.datetime(2025, 1, 1, 8, minute), bytearray(value, "utf-8"))

    out = tempfile.mkdtemp(prefix="intake-")
    write = ingest._batch_writer(os.path.join(out, "orders"), os.path.join(out, "quarantine"))
    batches = [[message(2, 20, 2)], [message(3, 30, 3)], [message(1, 10, 4)], [message(1, 10, 4)]]
    for number, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "message_id long, topic string, kafka_partition int, kafka_offset long, kafka_timestamp timestamp, value binary"), number)
    (row,) = ingest.stored_orders(spark, os.path.join(out, "orders")).collect()
    assert (row.order_id, row.message_id, row.distance_km) == ("A", 1, 1.0)
    # The later repeat and the replayed batch stored nothing.
    assert spark.read.parquet(os.path.join(out, "orders")).count() == 2


def test_live_commands_load_models_and_pass_their_options_on(spark, monkeypatch):
    from monsoon import live

    started = []
    monkeypatch.setattr(live.jobs, "start_live_scoring", lambda *a: started.append(a[1:]))
    monkeypatch.setattr(live.jobs, "start_order_file_intake", lambda *a: started.append(a[1:]))
    monkeypatch.setattr(live.eta, "load_terms", lambda root, segments, spark: {"3h": 1} if root == "/models" else {})
    live.start(spark, live.parse("score --servers s --models /models --checkpoints /c".split()))
    live.start(spark, live.parse("intake --servers s --folder /in --checkpoints /c".split()))
    assert started == [("s", {"3h": 1}, "/c"), ("/in", "/c", "s")]
    with pytest.raises(LookupError):
        live.start(spark, live.parse("score --servers s --models /none --checkpoints /c".split()))
