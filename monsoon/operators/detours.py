"""Routes around flooded streets on the city's road graph.

Orders of one hour share its flooded streets, and many share a start, so only the
different (hour, start, end) are searched: dry hours count as one. The searches
are dealt over as many groups as the order volume needs, and each group gets a
copy of the roads, whose number is checked, and of its hours' flooded streets.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon import config
from monsoon.functions.geo import cell_at, cell_size, cells_within
from monsoon.functions.numeric import haversine_m

#: Reach (metres) within which the nearest crossing is looked for, first the close ones.
SNAP_METRES = (500.0, 1500.0, 60_000.0)

#: A report also closes the street of a catalog point at most this far away (metres).
CATALOG_METRES = 150.0

#: A road graph with more sections than this is not one city's.
MAX_ROAD_SECTIONS = 2_000_000

#: Searches of one group take the roads into memory once.
ORDERS_PER_GROUP = 50_000

#: The flooded hours are dealt over so many shares; a group of searches has one.
HOUR_SHARES = 8


def flooded_streets(flood: DataFrame, catalog: DataFrame) -> DataFrame:
    """``hour_timestamp`` and ``streets``: the different streets reported flooded in that hour.

    A report names its street; it also stands for the street of a catalog point next to it.
    """
    size = cell_size(CATALOG_METRES)
    reports = flood.where(F.col("hour_timestamp").isNotNull())
    r = reports.select("hour_timestamp", "lat", "lng", cell_at(F.col("lat"), F.col("lng"), size).alias("cell")).distinct()
    points = catalog.select(F.col("street_name").alias("street"), "latitude", "longitude", F.explode(cells_within(F.col("latitude"), F.col("longitude"), CATALOG_METRES, size)).alias("cell"))
    beside = r.join(points, "cell").where(haversine_m("lat", "lng", "latitude", "longitude") <= CATALOG_METRES)
    named = reports.select("hour_timestamp", "street").union(beside.select("hour_timestamp", "street"))
    return named.where(F.col("street").isNotNull()).groupBy("hour_timestamp").agg(F.sort_array(F.collect_set("street")).alias("streets"))


def cell_width(metres: float) -> float:
    """About as wide (in degrees) as the reach, so that an order is compared with few crossings."""
    return metres / 100_000


def crossings_by_cell(edges: DataFrame, metres: float, into: str) -> DataFrame:
    """For each map ``cell``, the crossings at most ``metres`` away from any of its points."""
    ends = [edges.select(F.col(f"{end}_node").alias("node"), F.col(f"{end}_lat").alias("y"), F.col(f"{end}_lng").alias("x")) for end in ("from", "to")]
    cells = F.explode(cells_within(F.col("y"), F.col("x"), metres, cell_width(metres))).alias("cell")
    return ends[0].union(ends[1]).distinct().select(cells, F.struct("node", "y", "x").alias("at")).groupBy("cell").agg(F.collect_list("at").alias(into))


def with_crossing(orders: DataFrame, edges: DataFrame, lat: str, lng: str, into: str) -> DataFrame:
    """Add the crossing nearest to a point of the city; NULL for a point outside or without coordinates.

    The candidates of each map cell are listed once, so orders don't move.
    """
    inside = F.coalesce(F.col(lat).between(*config.CITY_BBOX[:2]) & F.col(lng).between(*config.CITY_BBOX[2:]), F.lit(False))
    for number, metres in enumerate(SNAP_METRES):
        near = f"near_{number}"
        cells, size = crossings_by_cell(edges, metres, near), cell_width(metres)
        open_end = F.when(inside & F.col(into).isNull(), cell_at(F.col(lat), F.col(lng), size)) if number else F.when(inside, cell_at(F.col(lat), F.col(lng), size))
        orders = orders.withColumn("cell", open_end).join(F.broadcast(cells), "cell", "left")
        away = F.transform(near, lambda at: F.struct(haversine_m(F.col(lat), F.col(lng), at["y"], at["x"]).alias("metres"), at["node"].alias("node")))
        found = F.array_min(F.filter(away, lambda each: each["metres"] <= metres))["node"]
        orders = orders.withColumn(into, F.coalesce(F.col(into), found) if number else found).drop("cell", near)
    return orders


def shortest_routes(wanted: DataFrame, closed: DataFrame, edges: DataFrame, groups: int) -> DataFrame:
    """The shortest way of every wanted route, as if all streets were dry and around the flooded ones.

    ``wanted`` has ``flood_hour``, ``from_node`` and ``to_node``; ``closed`` has the
    flooded ``streets`` of each ``flood_hour``. Returns the columns of ``wanted`` with
    ``direct_m``, ``flooded_m`` (how much of the direct way is flooded) and ``safe_m``;
    NULL where no way leads.

    The dry distances from a start are the same in every hour, so each group finds
    them once a start. They also lead the search around flooded streets, which
    then looks at few crossings beside the way.
    """

    def search(wanted: pa.Table, city: pa.Table) -> pa.Table:
        from heapq import heappop, heappush

        leaving: dict[int, list[tuple[int, float]]] = {}
        entering: dict[int, list[tuple[int, float, str]]] = {}
        flooded: dict[int, set[str]] = {}
        for start, end, metres, street, hours in zip(*(city.column(c).to_pylist() for c in ("from_node", "to_node", "length_m", "street_name", "hours"))):
            if hours is None:
                leaving.setdefault(start, []).append((end, metres))
                entering.setdefault(end, []).append((start, metres, street))
            for hour in hours or ():
                flooded.setdefault(hour, set()).add(street)

        def distances(start: int) -> dict[int, float]:
            """Metres from ``start`` to every crossing that it reaches over dry streets."""
            done, open_ends = {}, [(0.0, start)]
            while open_ends:
                metres, place = heappop(open_ends)
                if place not in done:
                    done[place] = metres
                    for end, length in leaving.get(place, ()):
                        if end not in done:
                            heappush(open_ends, (metres + length, end))
            return done

        def flooded_metres(start: int, end: int, direct: dict[int, float], wet: set[str]) -> float:
            """Metres through water of the shortest way; of equally short ways the drier one."""
            done, open_ends = set(), [(0.0, end)]
            while True:
                metres, place = heappop(open_ends)
                if place == start:
                    return metres
                if place not in done:
                    done.add(place)
                    for before, length, street in entering.get(place, ()):
                        if before in direct and direct[before] + length == direct[place]:
                            heappush(open_ends, (metres + length * (street in wet), before))

        def metres_around(start: int, end: int, direct: dict[int, float], wet: set[str]) -> float | None:
            """Metres of the shortest way without flooded streets, looked for from its end."""
            done, open_ends = set(), [(direct[end], 0.0, end)]
            while open_ends:
                _, metres, place = heappop(open_ends)
                if place == start:
                    return metres
                if place not in done:
                    done.add(place)
                    for before, length, street in entering.get(place, ()):
                        if before in direct and before not in done and street not in wet:
                            heappush(open_ends, (metres + length + direct[before], metres + length, before))
            return None

        rows, last, direct = [], None, {}
        for start, hour, end in sorted(zip(*(wanted.column(c).to_pylist() for c in ("from_node", "flood_hour", "to_node")))):
            if start != last:
                last, direct = start, distances(start)
            way, wet = direct.get(end), flooded.get(hour)
            through = None if way is None else flooded_metres(start, end, direct, wet) if wet else 0.0
            rows.append((hour, start, end, way, through, metres_around(start, end, direct, wet) if through else way))
        names = ("flood_hour", "from_node", "to_node", "direct_m", "flooded_m", "safe_m")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
        return pa.table({name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(zip(names, kinds))})

    # A group has some of the starts in one share of the hours, so a start with very many orders is spread.
    shares = -(-groups // HOUR_SHARES)
    share = lambda column: F.pmod(F.xxhash64(column), F.lit(HOUR_SHARES))
    dealt = wanted.withColumn("group", F.when(F.col("flood_hour") == 0, share("from_node")).otherwise(share("flood_hour")) + HOUR_SHARES * F.pmod(F.hash("from_node"), F.lit(shares)))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("copy")
    roads = edges.select("from_node", "to_node", "length_m", "street_name", F.lit(None).cast("array<long>").alias("hours"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOUR_SHARES * shares - 1).cast("long"))).alias("group"))
    hours = closed.select("flood_hour", F.explode("streets").alias("street_name")).groupBy("street_name", share("flood_hour").alias("share")).agg(F.collect_list("flood_hour").alias("hours"))
    city = roads.unionByName(hours.select("street_name", "hours", "share", copies).select("street_name", "hours", (F.col("share") + HOUR_SHARES * F.col("copy")).alias("group")), allowMissingColumns=True)
    found = dealt.groupBy("group").cogroup(city.groupBy("group"))
    return found.applyInArrow(search, "flood_hour long, from_node long, to_node long, direct_m double, flooded_m double, safe_m double")


def flood_aware_routes(orders: DataFrame, flood: DataFrame, catalog: DataFrame, edges: DataFrame) -> DataFrame:
    """Every order's shortest way over the roads, and the one around the streets flooded in its hour.

    Both ends are taken to their nearest crossing. ``direct_m`` and ``direct_min`` are the way as if all
    were dry, driven at ``config.DRY_KMH`` and through water at ``config.FLOODED_KMH``; ``safe_m`` and
    ``safe_min`` avoid flooded streets. Both are NULL where an end is unknown or
    outside the city, or where no (dry) way leads to the receiver. One row per order row.
    """
    sections = edges.count()
    if sections > MAX_ROAD_SECTIONS:
        raise ValueError(f"{sections} road sections; route one city at a time")
    spark = orders.sparkSession
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-orders.count() // ORDERS_PER_GROUP))
    placed = orders.select("id", "hour_timestamp", "senderLat", "senderLng", "receiverLat", "receiverLng")
    placed = with_crossing(placed, edges, "senderLat", "senderLng", "from_node")
    placed = with_crossing(placed, edges, "receiverLat", "receiverLng", "to_node")
    # One hour is one flood situation; all hours without flooded streets share number 0.
    closed = flooded_streets(flood, catalog).withColumn("flood_hour", F.unix_timestamp("hour_timestamp").cast("long"))
    counts = closed.select("hour_timestamp", "flood_hour", F.size("streets").alias("flooded_streets"))
    placed = placed.select("id", "hour_timestamp", "from_node", "to_node").join(counts, "hour_timestamp", "left")
    placed = placed.withColumn("flood_hour", F.coalesce("flood_hour", F.lit(0)))
    keys = ["flood_hour", "from_node", "to_node"]
    wanted = placed.where("from_node is not null and to_node is not null").select(*keys).distinct()
    routes = placed.join(shortest_routes(wanted, closed, edges, groups), keys, "left")
    minutes = lambda metres, kmh: metres / F.lit(kmh * 1000 / 60)
    dry = F.col("direct_m") - F.col("flooded_m")
    return routes.select(
        "id", "hour_timestamp", "from_node", "to_node", F.coalesce("flooded_streets", F.lit(0)).alias("flooded_streets"),
        "direct_m", "flooded_m", (minutes(dry, config.DRY_KMH) + minutes(F.col("flooded_m"), config.FLOODED_KMH)).alias("direct_min"),
        "safe_m", minutes(F.col("safe_m"), config.DRY_KMH).alias("safe_min"),
    )
