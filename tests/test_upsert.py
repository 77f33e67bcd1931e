"""Merging delivery batches into the stored feature table."""

import tempfile

import pytest
from pyspark.sql import functions as F

from duck import assert_matches
from monsoon.operators.clean import clean_orders
from monsoon.operators.upsert import PartitionedSnapshotTable, kept_versions, merge_batch
from monsoon.plans import expected_sql as X
from monsoon.plans import layers
from monsoon.plans import queries as Q


def test_upsert_equals_features_of_kept_versions(spark, small, odd):
    for d in (small, odd):
        assert_matches(Q.upsert_final_features(spark, d), d, X.UPSERT_FINAL_FEATURES_SQL)


def _context(spark, d):
    return layers.processed_weather(spark, d), layers.cleaned_flood(spark, d), layers.processed_market(spark, d)


def test_remerge_is_idempotent_and_failed_merge_keeps_previous(spark, small):
    deliveries = layers.raw(spark, small, "deliveries")
    table = PartitionedSnapshotTable(spark, tempfile.mkdtemp(prefix="ff-"))
    merge_batch(table, deliveries, *_context(spark, small))
    before = sorted(tuple(r) for r in table.read().collect())
    v = merge_batch(table, deliveries, *_context(spark, small))
    assert sorted(tuple(r) for r in table.read().collect()) == before and v == 2

    # A made-up batch whose evaluation fails mid-merge.
    broken = deliveries.withColumn("id", F.when(F.col("id").isNotNull(), F.raise_error(F.lit("merge failed"))))
    with pytest.raises(Exception):
        merge_batch(table, broken, *_context(spark, small))
    assert table.latest_version() == 2
    assert sorted(tuple(r) for r in table.read().collect()) == before


def test_later_version_replaces_earlier(spark, small):
    deliveries = layers.raw(spark, small, "deliveries")
    one = deliveries.filter(F.col("deliveredAt").isNotNull()).limit(1).cache()
    oid = one.first().id
    table = PartitionedSnapshotTable(spark, tempfile.mkdtemp(prefix="ff-"))
    merge_batch(table, one, *_context(spark, small))
    newer = one.withColumn("deliveredAt", F.col("deliveredAt") + F.expr("INTERVAL 1 HOUR")).withColumn(
        "orderStatus", F.lit("returned")
    )
    merge_batch(table, newer, *_context(spark, small))
    rows = table.read().filter(F.col("id") == oid).collect()
    assert {r.orderStatus for r in rows} == {"returned"}
    # An older version arriving afterwards does not win.
    merge_batch(table, one, *_context(spark, small))
    assert {r.orderStatus for r in table.read().filter(F.col("id") == oid).collect()} == {"returned"}


def test_merge_rewrites_only_touched_dates_and_moves_versions(spark, small):
    deliveries = layers.raw(spark, small, "deliveries")
    table = PartitionedSnapshotTable(spark, tempfile.mkdtemp(prefix="ff-"))
    merge_batch(table, deliveries, *_context(spark, small))
    first = table.manifest()
    one = deliveries.filter(F.col("deliveredAt").isNotNull()).limit(1).cache()
    row = one.first()
    # A made-up later version of one order, re-dated to another day.
    moved = one.withColumn("createdAt", F.col("createdAt") + F.expr("INTERVAL 3 DAYS")).withColumn(
        "deliveredAt", F.col("deliveredAt") + F.expr("INTERVAL 3 DAYS")
    )
    merge_batch(table, moved, *_context(spark, small))
    second = table.manifest()
    changed = {p for p in second if second[p] != first.get(p)} | (set(first) - set(second))
    assert 1 <= len(changed) <= 2
    rows = table.read().filter(F.col("id") == row.id).collect()
    assert rows and {r.deliveredAt for r in rows} == {r.deliveredAt for r in rows[:1]}
    expected = layers.features(spark, small, orders=clean_orders(kept_versions(deliveries.unionByName(moved))))
    assert table.read().count() == expected.count()


def test_separate_calls_grow_one_table(spark, small):
    from monsoon.plans import batch_jobs

    root = tempfile.mkdtemp(prefix="ff-")
    deliveries = layers.raw(spark, small, "deliveries")
    parts = []
    for k in range(2):
        folder = tempfile.mkdtemp(prefix="half-")
        deliveries.where(F.pmod(F.hash("id"), F.lit(2)) == k).write.parquet(f"{folder}/deliveries.parquet")
        for name in ("weather_hourly", "flood_reports", "market_snapshots"):
            layers.raw(spark, small, name).write.parquet(f"{folder}/{name}.parquet")
        parts.append(folder)
    for folder in parts:
        table = batch_jobs.upsert_final_features(spark, folder, root)
    assert_matches(table, small, X.UPSERT_FINAL_FEATURES_SQL)
