"""Flood-aware routes on a small invented road graph against Floyd-Warshall, and the stored route table."""

import random

import pytest

from monsoon.functions.numeric import haversine_m
from monsoon.operators import detours, routes

EDGES = "edge_id long, from_node long, to_node long, from_lat double, from_lng double, to_lat double, to_lng double, street_name string, length_m double"


@pytest.fixture(scope="module")
def roads():
    """A 5 x 5 grid of crossings with one-way streets, parallel sections, unnamed ones and a crossing no road reaches."""
    random.seed(4)
    at = lambda n: (10.70 + 0.01 * (n // 5), 106.60 + 0.01 * (n % 5))
    pairs = [(a, b) for a in range(24) for b in range(24) if a != b and abs(at(a)[0] - at(b)[0]) + abs(at(a)[1] - at(b)[1]) < 0.011]
    pairs = [p for p in pairs if random.random() < 0.85] + pairs[:3] + [(24, 23)]
    return [(i, a, b, *at(a), *at(b), random.choice(["Elm", "Oak", "Ash", "Fir", None]), random.uniform(900, 2000)) for i, (a, b) in enumerate(pairs)]


def shortest(roads, closed):
    best = {(a, b): 0.0 if a == b else float("inf") for a in range(25) for b in range(25)}
    for _, a, b, *_, street, metres in roads:
        if street not in closed:
            best[a, b] = min(best[a, b], metres)
    for k in range(25):
        for a in range(25):
            for b in range(25):
                best[a, b] = min(best[a, b], best[a, k] + best[k, b])
    return best


def test_routes_equal_all_pairs_search(spark, roads):
    edges = spark.createDataFrame(roads, EDGES)
    spot = lambda n: (10.7003 + 0.01 * (n // 5), 106.5998 + 0.01 * (n % 5))
    orders = [(f"{hour}-{a}-{b}", hour, *spot(a), *spot(b)) for hour in (1, 2, 3) for a in range(25) for b in range(25)]
    orders += [("far", 1, 10.45, 106.35, *spot(3)), ("nowhere", 1, 0.0, 0.0, *spot(3)), ("unknown", 1, None, 106.6, *spot(3)), ("far", 1, 10.45, 106.35, *spot(3))]
    orders = spark.createDataFrame(orders, "id string, h int, senderLat double, senderLng double, receiverLat double, receiverLng double")
    orders = orders.selectExpr("*", "timestamp_seconds(h * 3600) hour_timestamp")
    reports = [(1, 10.9, 106.9, "Oak"), (1, 10.9, 106.9, None), (2, 10.8001, 106.7, "Elm"), (2, 10.8, 106.7, "Elm"), (None, 10.7, 106.6, "Ash")]
    flood = spark.createDataFrame(reports, "h int, lat double, lng double, street string").selectExpr("*", "timestamp_seconds(h * 3600) hour_timestamp")
    catalog = spark.createDataFrame([("Fir", 10.8, 106.7), ("Ash", 10.85, 106.7)], "street_name string, latitude double, longitude double")
    found = detours.flood_aware_routes(orders, flood, catalog, edges).collect()
    rows = {r.id: r for r in found}
    assert len(found) == 25 * 25 * 3 + 4
    dry = shortest(roads, set())
    for hour, closed in ((1, {"Oak"}), (2, {"Elm", "Fir"}), (3, set())):
        safe = shortest(roads, closed)
        for (a, b), metres in dry.items():
            row = rows[f"{hour}-{a}-{b}"]
            assert (row.from_node, row.to_node, row.flooded_streets) == (a, b, len(closed))
            assert (row.direct_m or 0) == pytest.approx(0 if metres == float("inf") else metres)
            assert (row.safe_m is None) == (safe[a, b] == float("inf")) and (row.safe_m is None or row.safe_m == pytest.approx(safe[a, b]))
            assert row.safe_m is None or (row.flooded_m == 0) == (row.safe_m == pytest.approx(row.direct_m))
    assert rows["far"].from_node == 0 and rows["nowhere"].from_node is rows["unknown"].safe_m is None


def test_few_crossings_are_compared_with_an_order(spark):
    """An invented dense grid: the nearest crossing is found among those around it, not among all within a mile."""
    places = [(10 * a + b, 10.7 + 0.005 * a, 106.6 + 0.005 * b) for a in range(10) for b in range(10)]
    edges = spark.createDataFrame([(i, *here, *there, "Elm", 550.0) for i, (here, there) in enumerate(zip(places, places[1:]))], "edge_id long, from_node long, from_lat double, from_lng double, to_node long, to_lat double, to_lng double, street_name string, length_m double")
    orders = spark.createDataFrame([(node, lat + 0.001, lng - 0.001) for node, lat, lng in places], "id long, y double, x double")
    placed = detours.with_crossing(orders, edges, "y", "x", "crossing")
    assert all(row.id == row.crossing for row in placed.collect())
    listed = detours.crossings_by_cell(edges, detours.SNAP_METRES[0], "near")
    assert listed.selectExpr("max(size(near))").first()[0] <= 16


def test_one_pair_of_areas_opens_its_own_files(spark, medium, tmp_path):
    from monsoon.plans import layers

    table = routes.route_features(layers.features(spark, medium))
    path = routes.store_route_features(table, str(tmp_path / "routes"))
    pair = table.orderBy("from_area", "to_area").first()
    found = routes.routes_between(spark, path, pair.from_area, pair.to_area)
    assert sorted(found.collect()) == sorted(table.where((table.from_area == pair.from_area) & (table.to_area == pair.to_area)).collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "shelf" in plan.split("PartitionFilters")[1].split("]")[0] and "EqualTo(from_area" in plan


def test_points_find_all_reports_in_reach(spark):
    random.seed(9)
    make = lambda n: [(random.choice([1, 2]), random.uniform(59.9, 60.0), random.uniform(10.0, 10.2)) for _ in range(n)]
    schema = "h int, lat double, lng double"
    points, flood = (spark.createDataFrame(make(n), schema).selectExpr("timestamp_seconds(h) hour_timestamp", "lat", "lng") for n in (300, 40))
    near = points.alias("p").join(flood.alias("f"), "hour_timestamp").where(haversine_m("p.lat", "p.lng", "f.lat", "f.lng") <= 1200)
    expected = near.select("hour_timestamp", "p.lat", "p.lng").distinct()
    assert sorted(routes.points_near_floods(points, flood, 1200).collect()) == sorted(expected.collect())
