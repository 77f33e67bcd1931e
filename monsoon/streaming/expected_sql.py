"""DuckDB SQL stating what the topic and intake queries return, as an independent check.

The recorded topics are registered under their table names. A message value
counts as a JSON object only when the whole text parses as one; a numeric
field with a JSON value of another type is NULL, as in Spark's decoder.
"""

from __future__ import annotations

from monsoon.streaming.decode import ORDER_FIELDS, WEATHER_FIELDS

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"


def _field(name: str, kind: str) -> str:
    if kind == "string":
        return f"CASE WHEN ok THEN json_extract_string(j, '$.{name}') END AS {name}"
    return (
        f"CASE WHEN ok AND json_type(j, '$.{name}') IN {_NUMBER_TYPES} "
        f"THEN json_extract(j, '$.{name}')::DOUBLE END AS {name}"
    )


def _iso(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(\\+00:00|Z)$') "
        f"THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ)) END"
    )


def _decoded(table: str, fields) -> str:
    cols = ", ".join(_field(f.name, "string" if f.dataType.simpleString() == "string" else "double") for f in fields)
    return f"""
  SELECT message_id, timezone('UTC', kafka_timestamp) AS kafka_timestamp, topic, ok, {cols}
  FROM (
    SELECT *, coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT', false) AS ok
    FROM (SELECT *, TRY_CAST(decode(value) AS JSON) AS j FROM {table})
  )"""


_ORDER_NAMES = ", ".join(f.name for f in ORDER_FIELDS.fields)

STREAMS_SQL = f"""
WITH
order_dec AS ({_decoded('order_messages', ORDER_FIELDS.fields)}),
orders AS (SELECT message_id, kafka_timestamp, {_ORDER_NAMES}, {_iso('createdAt')} AS event_time, topic, ok FROM order_dec),
weather_dec AS ({_decoded('weather_readings', WEATHER_FIELDS.fields)}),
readings AS (
  SELECT message_id, kafka_timestamp, {_iso('"timestamp"')} AS "timestamp", prcp_mm, temp, wspd_kmh, condition_label, topic
  FROM weather_dec
),
pairs AS (
  SELECT o.message_id AS order_message_id, r.message_id AS reading_message_id, o.order_id, o.distance_km,
         o.traffic_congestion_index, o.serviceType, o.event_time AS order_time, r."timestamp" AS reading_time, r.prcp_mm
  FROM orders o JOIN readings r
    ON o.event_time >= r."timestamp" - INTERVAL 600 SECOND AND o.event_time <= r."timestamp" + INTERVAL 600 SECOND
  WHERE o.event_time IS NOT NULL AND r."timestamp" IS NOT NULL
)
"""

ORDER_STREAM_DECODE_SQL = STREAMS_SQL + f"SELECT message_id, kafka_timestamp, {_ORDER_NAMES}, event_time FROM orders"

WEATHER_STREAM_DECODE_SQL = STREAMS_SQL + """
SELECT message_id, kafka_timestamp, "timestamp", prcp_mm, temp, wspd_kmh, condition_label FROM readings
"""

STREAM_INTERVAL_JOIN_SQL = STREAMS_SQL + "SELECT * FROM pairs"

STREAM_UNMATCHED_ORDERS_SQL = STREAMS_SQL + """
SELECT message_id, order_id, event_time AS order_time FROM orders o
WHERE event_time IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM readings r WHERE r."timestamp" IS NOT NULL
    AND o.event_time BETWEEN r."timestamp" - INTERVAL 600 SECOND AND r."timestamp" + INTERVAL 600 SECOND)
"""

STREAM_SCORED_CONTEXT_COUNTS_SQL = STREAMS_SQL + """
SELECT date_trunc('hour', order_time) + INTERVAL 7 HOUR AS window_start, serviceType,
       CASE WHEN prcp_mm > 10 THEN 'rain' ELSE 'normal' END AS context, count(*) AS pairs
FROM pairs
WHERE serviceType IN ('3h', '5h') AND distance_km IS NOT NULL AND traffic_congestion_index IS NOT NULL
GROUP BY ALL
"""

WEATHER_STREAM_GAPS_SQL = STREAMS_SQL + """
, occupied AS (
  SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS slot FROM readings WHERE "timestamp" IS NOT NULL
),
slots AS (
  SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 5 MINUTE)) AS slot FROM occupied
)
SELECT slot AS slot_start FROM slots WHERE slot NOT IN (SELECT slot FROM occupied)
"""

LATE_STREAM_MESSAGES_SQL = STREAMS_SQL + """
SELECT topic, message_id, event_time, kafka_timestamp,
       CAST(floor((epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM orders WHERE event_time IS NOT NULL AND epoch_us(kafka_timestamp) - epoch_us(event_time) > 600000000
UNION ALL
SELECT topic, message_id, "timestamp", kafka_timestamp,
       CAST(floor((epoch_us(kafka_timestamp) - epoch_us("timestamp")) / 1000000) AS BIGINT)
FROM readings WHERE "timestamp" IS NOT NULL AND epoch_us(kafka_timestamp) - epoch_us("timestamp") > 600000000
"""

STREAM_ORDER_INGEST_SQL = STREAMS_SQL + """
SELECT order_id, event_time AS createdAt, distance_km, traffic_congestion_index, weight, sender_lat, sender_lng,
       receiver_lat, receiver_lng, serviceType, message_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp, message_id) AS k
  FROM orders WHERE ok AND order_id IS NOT NULL
) WHERE k = 1
"""

INGEST_ORDER_FILES_SQL = f"""
WITH files AS (
  SELECT file_path, timezone('UTC', modified_at) AS modified_at, j,
         coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT', false) AS ok
  FROM (SELECT *, TRY_CAST(content AS JSON) AS j FROM order_files)
  WHERE regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^order_[^/]*\\.json$')
),
parsed AS (
  SELECT file_path, modified_at, {", ".join(_field(f.name, "string" if f.dataType.simpleString() == "string" else "double") for f in ORDER_FIELDS.fields)}
  FROM files WHERE ok
)
SELECT coalesce(order_id, 'F-' || md5(file_path)) AS order_id,
       coalesce({_iso('createdAt')}, modified_at) AS createdAt,
       coalesce(distance_km, 0.0) AS distance_km, coalesce(traffic_congestion_index, 0.0) AS traffic_congestion_index,
       weight, sender_lat, sender_lng, receiver_lat, receiver_lng, serviceType, file_path
FROM parsed
"""

_FLOOD_TEXT = """replace(replace("timestamp", 'T', ' '), 'Z', '')"""

CUSTOMER_DELAY_ALERTS_SQL = STREAMS_SQL + f"""
, reports AS (
  SELECT 'rain' AS reason, "timestamp" AS at FROM readings WHERE prcp_mm > 5
  UNION ALL
  SELECT 'flood', CASE WHEN regexp_matches("timestamp", '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}(:\\d{{2}})?Z?$')
    THEN try_strptime({_FLOOD_TEXT} || CASE WHEN length({_FLOOD_TEXT}) = 16 THEN ':00' ELSE '' END, '%Y-%m-%d %H:%M:%S') END
  FROM flood_reports
  WHERE lat BETWEEN 10.4 AND 11.2 AND lng BETWEEN 106.3 AND 107.1 AND (coalesce(verified, false) OR coalesce(source IN ('iot', 'station'), false))
)
SELECT DISTINCT o.order_id, r.reason, o.event_time AS order_time
FROM orders o JOIN reports r
  ON r.at BETWEEN o.event_time AND o.event_time + CASE o.serviceType WHEN '3h' THEN INTERVAL 3 HOUR ELSE INTERVAL 5 HOUR END
WHERE o.serviceType IN ('3h', '5h') AND o.order_id IS NOT NULL
"""
