"""Fixed read schemas of the four raw CSV feeds.

CSV feeds are read by position against these schemas, never inferred: a
header that names columns differently is ignored, and a cell that does not
fit its type becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


ORDERS_CSV = _schema(
    ("id", S), ("createdAt", TS), ("deliveredAt", TS), ("expectedDeliveryTime", TS), ("mdh", S),
    ("package_name", S), ("orderStatus", S), ("senderAddress", S), ("senderLat", D), ("senderLng", D),
    ("receiverAddress", S), ("receiverLat", D), ("receiverLng", D), ("shippingDistance", D), ("shipper", S),
    ("weight", D), ("serviceType", S), ("image", S),
)

WEATHER_CSV = _schema(
    ("timestamp", TS), ("temp", D), ("rhum", I), ("prcp", D), ("wdir", I), ("wspd", D), ("cldc", I),
    ("pres", D), ("coco", I),
)

FLOOD_CSV = _schema(
    ("flood_id", S), ("timestamp", S), ("street", S), ("district", S), ("lat", D), ("lng", D),
    ("depth_cm", D), ("duration_min", I), ("flood_level", S), ("traffic_impact", S),
    ("rainfall_trigger_mm", D), ("source", S), ("verified", B),
)

MARKET_CSV = _schema(
    ("timestamp", S), ("fuel_price_vnd_liter", L), ("traffic_congestion_index", D), ("avg_vehicle_speed_kmh", D),
    ("delivery_fee_avg_vnd", L), ("freight_cost_index", D), ("rice_price_vnd_kg", L), ("veg_price_vnd_kg", L),
    ("active_delivery_vehicles", I), ("rain_flag", I), ("road_incidents", I),
)

CSV_FEEDS = {
    "deliveries": ORDERS_CSV,
    "weather_hourly": WEATHER_CSV,
    "flood_reports": FLOOD_CSV,
    "market_snapshots": MARKET_CSV,
}
