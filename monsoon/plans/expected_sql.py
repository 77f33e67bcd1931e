"""DuckDB SQL stating what each batch query returns, used as an independent check.

Each constant is one SQL statement over the raw tables registered as views
under their own names (``deliveries``, ``weather_hourly``, ...). They share the
layer definitions in ``LAYERS_SQL`` and restate every rule independently of the
Spark code. Two DuckDB differences are bridged here: rounding goes through
DECIMAL so halves round away from zero on the decimal value as Spark does, and
division by zero is turned into NULL explicitly.
"""

from __future__ import annotations

from monsoon.functions.labels import CONDITION_LABELS


def _r(expr: str, places: int) -> str:
    return f"round(CAST(({expr}) AS DECIMAL(38,10)), {places})::DOUBLE"


def _local(expr: str) -> str:
    return f"(timezone('UTC', {expr}) + INTERVAL 7 HOUR)"


def _utc_text(expr: str) -> str:
    norm = f"replace(replace({expr}, 'T', ' '), 'Z', '')"
    return (
        f"CASE WHEN regexp_matches({expr}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}(:\\d{{2}})?Z?$') "
        f"THEN try_strptime(CASE WHEN length({norm}) = 16 THEN {norm} || ':00' ELSE {norm} END, '%Y-%m-%d %H:%M:%S') END"
    )


def _strict_utc_text(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


_LABEL_CASE = (
    "CASE coco "
    + " ".join(f"WHEN {code} THEN '{label}'" for code, label in CONDITION_LABELS.items())
    + " ELSE 'Unknown' END"
)

_CONGESTION_CASE = (
    "CASE WHEN traffic_congestion_index < 2 THEN 'free_flow' "
    "WHEN traffic_congestion_index < 4 THEN 'normal' "
    "WHEN traffic_congestion_index < 6 THEN 'congested' "
    "WHEN traffic_congestion_index < 8 THEN 'heavy' ELSE 'gridlock' END"
)

_MARKET_MEASURES = (
    "fuel_price_vnd_liter, traffic_congestion_index, avg_vehicle_speed_kmh, delivery_fee_avg_vnd, "
    "freight_cost_index, rice_price_vnd_kg, veg_price_vnd_kg, active_delivery_vehicles, rain_flag, road_incidents"
)

_ORDER_REST = (
    "mdh, package_name, orderStatus, senderAddress, senderLat, senderLng, receiverAddress, "
    "receiverLat, receiverLng, shippingDistance, shipper, weight, serviceType, image"
)

# The processed layers and final_features as CTEs (no trailing SELECT).
LAYERS_SQL = f"""
WITH
processed_orders AS (
  SELECT id, {_local('createdAt')} AS createdAt, {_local('deliveredAt')} AS deliveredAt,
         {_local('expectedDeliveryTime')} AS expectedDeliveryTime, {_ORDER_REST},
         date_trunc('hour', {_local('createdAt')}) AS hour_timestamp
  FROM deliveries
),
processed_weather AS (
  SELECT {_local('"timestamp"')} AS "timestamp", temp AS temp_c, rhum AS rhum_pct,
         coalesce(prcp, 0.0) AS prcp_mm, wdir AS wdir_deg, wspd AS wspd_kmh, cldc AS cldc_pct,
         pres AS pres_hpa, coco AS coco_code, {_LABEL_CASE} AS condition_label,
         CASE WHEN coalesce(prcp, 0.0) > 5 OR coco IN (7, 8, 9, 17, 18) THEN 1 ELSE 0 END AS is_heavy_rain,
         date_trunc('hour', {_local('"timestamp"')}) AS hour_timestamp
  FROM weather_hourly
),
flood_local AS (
  SELECT *, ({_utc_text('"timestamp"')}) + INTERVAL 7 HOUR AS ts_local FROM flood_reports
),
cleaned_flood AS (
  SELECT flood_id, ts_local AS "timestamp", street, district, lat, lng, depth_cm, duration_min,
         flood_level, traffic_impact, rainfall_trigger_mm, source, verified,
         0.7 * depth_cm + 0.3 * duration_min AS severity_score,
         date_trunc('hour', ts_local) AS hour_timestamp
  FROM flood_local
  WHERE lat BETWEEN 10.4 AND 11.2 AND lng BETWEEN 106.3 AND 107.1
    AND (coalesce(verified, false) OR coalesce(source IN ('iot', 'station'), false))
),
flood_point_hour AS (
  SELECT hour_timestamp, street, district, lat, lng,
         avg(depth_cm) AS flood_avg_depth_cm, avg(severity_score) AS flood_avg_severity,
         avg(duration_min) AS flood_avg_duration, count(flood_id) AS point_report_count, 1 AS has_flood
  FROM cleaned_flood GROUP BY hour_timestamp, street, district, lat, lng
),
flood_hourly AS (
  SELECT hour_timestamp, avg(depth_cm) AS flood_avg_depth_cm, max(depth_cm) AS flood_max_depth_cm,
         avg(severity_score) AS flood_avg_severity, avg(rainfall_trigger_mm) AS avg_rainfall_trigger_mm,
         count(flood_id) AS flood_point_count,
         CASE WHEN count(flood_id) > 0 THEN 1 ELSE 0 END AS has_flood
  FROM cleaned_flood GROUP BY hour_timestamp
),
market_local AS (
  SELECT *, ({_utc_text('"timestamp"')}) + INTERVAL 7 HOUR AS ts_local FROM market_snapshots
),
processed_market AS (
  SELECT ts_local AS "timestamp", {_MARKET_MEASURES}, {_CONGESTION_CASE} AS congestion_level,
         date_trunc('hour', ts_local) AS hour_timestamp
  FROM market_local
),
market_enrich_base AS (
  SELECT ({_strict_utc_text('"timestamp"')}) + INTERVAL 7 HOUR AS ts_local,
         fuel_price_vnd_liter::DOUBLE AS fuel_price_vnd_liter, traffic_congestion_index::DOUBLE AS traffic_congestion_index,
         avg_vehicle_speed_kmh::DOUBLE AS avg_vehicle_speed_kmh, delivery_fee_avg_vnd::DOUBLE AS delivery_fee_avg_vnd,
         freight_cost_index::DOUBLE AS freight_cost_index, rice_price_vnd_kg::DOUBLE AS rice_price_vnd_kg,
         veg_price_vnd_kg::DOUBLE AS veg_price_vnd_kg, active_delivery_vehicles::DOUBLE AS active_delivery_vehicles,
         rain_flag, road_incidents::DOUBLE AS road_incidents
  FROM market_snapshots
),
enriched_market AS (
  SELECT ts_local AS "timestamp", fuel_price_vnd_liter, traffic_congestion_index, avg_vehicle_speed_kmh,
         delivery_fee_avg_vnd, freight_cost_index, rice_price_vnd_kg, veg_price_vnd_kg, active_delivery_vehicles,
         rain_flag, road_incidents, congestion_level,
         {_r('0.02 * fuel_price_vnd_liter', 0)} AS fuel_cost_per_km_vnd,
         {_r('0.4 * freight_cost_index + 0.4 * traffic_congestion_index + 0.2 * road_incidents', 2)} AS market_pressure_index,
         date_trunc('hour', ts_local + INTERVAL 30 MINUTE) AS hour_timestamp,
         cmult AS congestion_fee_multiplier, rmult AS rain_fee_multiplier,
         {_r('delivery_fee_avg_vnd * cmult * rmult', 0)} AS adjusted_delivery_fee_vnd
  FROM (
    SELECT *, CASE congestion_level WHEN 'gridlock' THEN 1.5 WHEN 'heavy' THEN 1.3 WHEN 'congested' THEN 1.1 ELSE 1.0 END::DOUBLE AS cmult,
           CASE WHEN rain_flag = 1 THEN 1.2 ELSE 1.0 END::DOUBLE AS rmult
    FROM (SELECT *, {_CONGESTION_CASE} AS congestion_level FROM market_enrich_base)
  )
),
joined AS (
  SELECT o.hour_timestamp, o.id, o.createdAt, o.deliveredAt, o.expectedDeliveryTime,
         o.mdh, o.package_name, o.orderStatus, o.senderAddress, o.senderLat, o.senderLng, o.receiverAddress,
         o.receiverLat, o.receiverLng, o.shippingDistance, o.shipper, o.weight, o.serviceType, o.image,
         w."timestamp" AS weather_timestamp, w.temp_c, w.rhum_pct, w.prcp_mm, w.wdir_deg, w.wspd_kmh,
         w.cldc_pct, w.pres_hpa, w.coco_code, w.condition_label, w.is_heavy_rain,
         coalesce(f.flood_avg_depth_cm, 0.0) AS flood_avg_depth_cm, f.flood_max_depth_cm,
         coalesce(f.flood_avg_severity, 0.0) AS flood_avg_severity,
         coalesce(f.avg_rainfall_trigger_mm, 0.0) AS avg_rainfall_trigger_mm,
         coalesce(f.flood_point_count, 0) AS flood_point_count, coalesce(f.has_flood, 0) AS has_flood,
         m."timestamp" AS market_timestamp, m.fuel_price_vnd_liter, m.traffic_congestion_index,
         m.avg_vehicle_speed_kmh, m.delivery_fee_avg_vnd, m.freight_cost_index, m.rice_price_vnd_kg,
         m.veg_price_vnd_kg, m.active_delivery_vehicles, m.rain_flag, m.road_incidents,
         {_r("date_diff('second', o.createdAt, o.deliveredAt) / 60", 2)} AS actual_duration_min,
         {_r("date_diff('second', o.createdAt, o.expectedDeliveryTime) / 60", 2)} AS expected_duration_min
  FROM processed_orders o
  LEFT JOIN processed_weather w ON o.hour_timestamp = w.hour_timestamp
  LEFT JOIN flood_hourly f ON o.hour_timestamp = f.hour_timestamp
  LEFT JOIN processed_market m ON o.hour_timestamp = m.hour_timestamp
),
final_features AS (
  SELECT *, CASE WHEN delay_min > 0 THEN 1 ELSE 0 END AS is_late,
         hour(createdAt)::INTEGER AS order_hour, (dayofweek(createdAt) + 1)::INTEGER AS order_dow,
         CASE WHEN prcp_mm IS NULL OR prcp_mm = 0 THEN 'no_rain' WHEN prcp_mm < 2.5 THEN 'light'
              WHEN prcp_mm < 7.5 THEN 'moderate' ELSE 'heavy' END AS rain_level
  FROM (SELECT *, {_r('actual_duration_min - expected_duration_min', 2)} AS delay_min FROM joined)
),
segmented AS (
  SELECT *,
    CASE WHEN prcp_mm > 5 AND has_flood = 1 THEN 'CRITICAL_Rain_Flood' WHEN prcp_mm > 5 THEN 'HIGH_Rain_Only'
         WHEN has_flood = 1 THEN 'STRESS_Flood_Only' ELSE 'NORMAL' END AS risk_segment,
    CASE WHEN is_heavy_rain = 1 AND has_flood = 1 THEN 'rain_flood' WHEN has_flood = 1 THEN 'flood_only'
         WHEN is_heavy_rain = 1 THEN 'rain_only' ELSE 'normal' END AS economic_context,
    CASE WHEN has_flood = 1 AND prcp_mm > 5 THEN 'rain_flood' WHEN has_flood = 1 THEN 'flood_only'
         WHEN prcp_mm > 5 OR condition_label IN ('Heavy Rain', 'Thunderstorm') THEN 'rain_only'
         ELSE 'normal' END AS spatial_context,
    CASE WHEN flood_avg_depth_cm > 0 THEN 'flood_only' ELSE 'normal' END AS training_context,
    CASE WHEN has_flood = 1 THEN 'flood_only' WHEN is_heavy_rain = 1 THEN 'rain_only' ELSE 'normal' END AS three_way_context,
    CASE WHEN order_hour BETWEEN 7 AND 9 OR order_hour BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_peak_hour,
    delivery_fee_avg_vnd / NULLIF(actual_duration_min, 0) AS income_per_min
  FROM final_features
),
express AS (SELECT * FROM segmented WHERE serviceType IN ('3h', '5h'))
"""

_FINAL_COLUMNS = (
    "hour_timestamp, id, createdAt, deliveredAt, expectedDeliveryTime, " + _ORDER_REST + ", "
    "weather_timestamp, temp_c, rhum_pct, prcp_mm, wdir_deg, wspd_kmh, cldc_pct, pres_hpa, coco_code, "
    "condition_label, is_heavy_rain, flood_avg_depth_cm, flood_max_depth_cm, flood_avg_severity, "
    "avg_rainfall_trigger_mm, flood_point_count, has_flood, market_timestamp, " + _MARKET_MEASURES + ", "
    "actual_duration_min, expected_duration_min, delay_min, is_late, order_hour, order_dow, rain_level"
)


def _late_rate() -> str:
    return _r("sum(is_late) / count(*) * 100", 2)


PROCESS_WEATHER_SQL = LAYERS_SQL + "SELECT * FROM processed_weather"
PROCESS_ORDERS_SQL = LAYERS_SQL + "SELECT * FROM processed_orders"
PROCESS_FLOOD_SQL = LAYERS_SQL + "SELECT * FROM cleaned_flood"
PROCESS_MARKET_SQL = LAYERS_SQL + "SELECT * FROM processed_market"
ENRICH_MARKET_SQL = LAYERS_SQL + "SELECT * FROM enriched_market"
FLOOD_BY_POINT_HOUR_SQL = LAYERS_SQL + "SELECT * FROM flood_point_hour"
FLOOD_BY_HOUR_SQL = LAYERS_SQL + "SELECT * FROM flood_hourly"
FINAL_FEATURES_SQL = LAYERS_SQL + f"SELECT {_FINAL_COLUMNS} FROM final_features"

RAIN_IMPACT_SQL = LAYERS_SQL + f"""
SELECT serviceType, rain_level, count(*) AS total_orders, {_r('avg(delay_min)', 2)} AS avg_delay_min,
       {_late_rate()} AS late_rate_percentage, {_r('avg(prcp_mm)', 2)} AS avg_actual_prcp
FROM express GROUP BY serviceType, rain_level ORDER BY serviceType, avg_delay_min, rain_level
"""

COMPOUND_RISK_SQL = LAYERS_SQL + f"""
SELECT risk_segment, count(*) AS order_volume, {_r('avg(delay_min)', 2)} AS avg_delay_min,
       {_r('avg(traffic_congestion_index)', 2)} AS avg_traffic_index, {_late_rate()} AS late_probability_pct
FROM express GROUP BY risk_segment ORDER BY late_probability_pct DESC, risk_segment
"""

LATE_HOTSPOTS_SQL = LAYERS_SQL + f"""
SELECT serviceType, rain_level, count(*) AS late_order_count,
       {_r('avg(flood_avg_severity)', 2)} AS avg_flood_severity_at_delivery
FROM express WHERE is_late = 1 GROUP BY serviceType, rain_level
ORDER BY late_order_count DESC, serviceType, rain_level
"""

INCOME_PENALTY_SQL = LAYERS_SQL + f"""
SELECT economic_context AS context_segment, count(*) AS order_volume,
       {_r('avg(actual_duration_min)', 2)} AS avg_time_mins, {_r('avg(income_per_min)', 2)} AS income_per_min_raw,
       {_r('avg(traffic_congestion_index)', 2)} AS avg_traffic
FROM segmented GROUP BY economic_context ORDER BY income_per_min_raw DESC, context_segment
"""

PRICING_WHAT_IF_SQL = LAYERS_SQL + f"""
SELECT economic_context AS context_segment, {_r('avg(income_per_min)', 2)} AS old_income_min,
       {_r("avg(delivery_fee_avg_vnd * CASE economic_context WHEN 'rain_flood' THEN 1.5 WHEN 'rain_only' THEN 1.3 ELSE 1.0 END::DOUBLE / NULLIF(actual_duration_min, 0))", 2)} AS new_income_min
FROM segmented GROUP BY economic_context ORDER BY context_segment
"""

ROUTE_SUMMARY_SQL = LAYERS_SQL + f"""
SELECT spatial_context AS context_segment, count(*) AS volume, {_r('avg(shippingDistance)', 2)} AS avg_distance_km,
       {_r('avg(actual_duration_min)', 2)} AS avg_duration_min,
       {_r('avg(shippingDistance / actual_duration_min)', 4)} AS avg_efficiency,
       {_r('avg(traffic_congestion_index)', 2)} AS avg_traffic
FROM segmented WHERE actual_duration_min > 0 GROUP BY spatial_context ORDER BY avg_efficiency DESC, context_segment
"""

ROUTE_DISTANCE_SQL = LAYERS_SQL + f"""
SELECT spatial_context AS context_segment, {_r('avg(shippingDistance)', 2)} AS avg_distance_km
FROM segmented GROUP BY spatial_context ORDER BY context_segment
"""

ROUTE_DURATION_SQL = LAYERS_SQL + f"""
SELECT spatial_context AS context_segment, {_r('avg(actual_duration_min)', 2)} AS avg_duration_min
FROM segmented WHERE actual_duration_min > 0 GROUP BY spatial_context ORDER BY context_segment
"""

ROUTE_EFFICIENCY_SQL = LAYERS_SQL + f"""
SELECT spatial_context AS context_segment, {_r('avg(shippingDistance / actual_duration_min)', 4)} AS efficiency
FROM segmented WHERE actual_duration_min > 0 GROUP BY spatial_context ORDER BY context_segment
"""

SEVERITY_CORRELATION_SQL = LAYERS_SQL + f"""
SELECT {_r('regr_sxy(actual_duration_min, flood_avg_severity) / NULLIF(sqrt(regr_sxx(actual_duration_min, flood_avg_severity) * regr_syy(actual_duration_min, flood_avg_severity)), 0)', 3)} AS corr_severity_duration
FROM segmented WHERE has_flood = 1
"""

CONGESTION_DISTRIBUTION_SQL = LAYERS_SQL + """
SELECT congestion_level, count(*) AS count FROM enriched_market GROUP BY congestion_level
ORDER BY count DESC, congestion_level
"""

FEES_BY_CONGESTION_SQL = LAYERS_SQL + """
SELECT congestion_level, avg(delivery_fee_avg_vnd) AS avg_base_fee, avg(adjusted_delivery_fee_vnd) AS avg_adjusted_fee,
       avg(fuel_cost_per_km_vnd) AS avg_fuel_cost_km
FROM enriched_market GROUP BY congestion_level ORDER BY avg_adjusted_fee DESC, congestion_level
"""

_SAMPLE_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["id"] + [c.strip() for c in _FINAL_COLUMNS.split(",") if c.strip() != "id"]
)

FINAL_FEATURES_SAMPLE_SQL = LAYERS_SQL + f"""
SELECT {_FINAL_COLUMNS} FROM final_features ORDER BY {_SAMPLE_ORDER} LIMIT 1000
"""

APPROX_ACTIVE_SHIPPERS_BY_DAY_SQL = LAYERS_SQL + """
SELECT CAST(createdAt AS DATE) AS order_date, count(*) AS orders, count(DISTINCT shipper) AS active_shippers
FROM processed_orders GROUP BY order_date
"""

SHIPPER_INCOME_BY_CONTEXT_SQL = LAYERS_SQL + f"""
SELECT shipper, economic_context AS context_segment, count(*) AS orders,
       {_r('avg(income_per_min)', 2)} AS income_per_min, {_r('avg(actual_duration_min)', 2)} AS avg_duration_min
FROM segmented GROUP BY shipper, economic_context
"""

MONTHLY_LATENESS_TREND_SQL = LAYERS_SQL + f"""
SELECT strftime(createdAt, '%Y-%m') AS order_month, serviceType, count(*) AS orders,
       {_r('avg(delay_min)', 2)} AS avg_delay_min, {_r('sum(is_late) / count(*) * 100', 2)} AS late_rate_pct,
       {_r("sum(CASE WHEN rain_level <> 'no_rain' THEN 1 ELSE 0 END) / count(*) * 100", 2)} AS rainy_share_pct
FROM express GROUP BY order_month, serviceType ORDER BY order_month, serviceType
"""

INCOME_PER_KM_BY_CONTEXT_SQL = LAYERS_SQL + f"""
SELECT economic_context AS context_segment, count(*) AS orders,
       {_r('avg(CASE WHEN shippingDistance > 0 AND delivery_fee_avg_vnd IS NOT NULL THEN delivery_fee_avg_vnd / (shippingDistance / 1000) END)', 2)} AS income_per_km
FROM segmented GROUP BY economic_context
"""

DETOUR_INDEX_BY_CONTEXT_SQL = LAYERS_SQL + f"""
SELECT context_segment, count(*) AS orders, {_r('avg(shippingDistance / straight_m)', 4)} AS avg_detour_index
FROM (
  SELECT spatial_context AS context_segment, shippingDistance,
         2 * 6371000.0 * asin(least(1.0, sqrt(
           pow(sin((radians(receiverLat) - radians(senderLat)) / 2), 2)
           + cos(radians(senderLat)) * cos(radians(receiverLat))
             * pow(sin((radians(receiverLng) - radians(senderLng)) / 2), 2)))) AS straight_m
  FROM segmented
  WHERE shippingDistance IS NOT NULL AND senderLat IS NOT NULL AND senderLng IS NOT NULL
    AND receiverLat IS NOT NULL AND receiverLng IS NOT NULL
)
WHERE straight_m > 0 GROUP BY context_segment
"""

TOP_LATE_SHIPPERS_SQL = LAYERS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY late_orders DESC, shipper) AS INTEGER) AS "rank", shipper, orders, late_orders,
       {_r('late_orders / orders * 100', 2)} AS late_rate_pct
FROM (SELECT shipper, count(*) AS orders, CAST(sum(is_late) AS BIGINT) AS late_orders
      FROM express WHERE shipper IS NOT NULL GROUP BY shipper)
ORDER BY late_orders DESC, shipper LIMIT 20
"""

SEGMENT_DEFINITION_CROSSTAB_SQL = LAYERS_SQL + """
SELECT risk_segment, economic_context, spatial_context, training_context, three_way_context, count(*) AS orders
FROM segmented GROUP BY ALL
"""

SLA_COMPLIANCE_BY_SEGMENT_SQL = LAYERS_SQL + f"""
SELECT serviceType, training_context AS context_segment, count(*) AS orders,
       CAST(sum(CASE WHEN (serviceType = '3h' AND actual_duration_min <= 240)
                       OR (serviceType = '5h' AND actual_duration_min <= 360) THEN 1 ELSE 0 END) AS BIGINT) AS compliant_orders,
       {_r("sum(CASE WHEN (serviceType = '3h' AND actual_duration_min <= 240) OR (serviceType = '5h' AND actual_duration_min <= 360) THEN 1 ELSE 0 END) / count(*) * 100", 2)} AS compliance_pct
FROM express GROUP BY serviceType, training_context
"""

PEAK_HOUR_DELAY_SQL = LAYERS_SQL + f"""
SELECT serviceType, is_peak_hour, count(*) AS orders, {_r('avg(delay_min)', 2)} AS avg_delay_min,
       {_late_rate()} AS late_rate_pct
FROM express GROUP BY serviceType, is_peak_hour
"""

FLOOD_HOTSPOTS_BY_DISTRICT_SQL = LAYERS_SQL + f"""
SELECT district, hour(hour_timestamp)::INTEGER AS hour_of_day, count(*) AS reports,
       {_r('avg(depth_cm)', 2)} AS avg_depth_cm, max(depth_cm) AS max_depth_cm
FROM cleaned_flood WHERE hour_timestamp IS NOT NULL GROUP BY district, hour_of_day
"""

FLOOD_REPORT_REJECTS_SQL = """
SELECT flood_id, reason, count(*) AS "rows" FROM (
  SELECT flood_id,
    CASE WHEN NOT coalesce(lat BETWEEN 10.4 AND 11.2 AND lng BETWEEN 106.3 AND 107.1, false) THEN 'out_of_area'
         WHEN NOT (coalesce(verified, false) OR coalesce(source IN ('iot', 'station'), false)) THEN 'untrusted'
    END AS reason
  FROM flood_reports
) WHERE reason IS NOT NULL GROUP BY flood_id, reason
"""

HOURLY_CONTEXT_SQL = LAYERS_SQL + """
SELECT coalesce(w.hour_timestamp, f.hour_timestamp, m.hour_timestamp) AS hour_timestamp,
       coalesce(w.weather_rows, 0) AS weather_rows, coalesce(m.market_rows, 0) AS market_rows,
       w.prcp_mm, w.is_heavy_rain, coalesce(f.has_flood, 0) AS has_flood,
       coalesce(f.flood_point_count, 0) AS flood_point_count, CASE WHEN f.hour_timestamp IS NULL THEN 0.0 ELSE f.flood_avg_depth_cm END AS flood_avg_depth_cm,
       m.traffic_congestion_index, m.delivery_fee_avg_vnd
FROM (SELECT hour_timestamp, count(*) AS weather_rows, max(prcp_mm) AS prcp_mm, max(is_heavy_rain) AS is_heavy_rain
      FROM processed_weather WHERE hour_timestamp IS NOT NULL GROUP BY hour_timestamp) w
FULL OUTER JOIN (SELECT * FROM flood_hourly WHERE hour_timestamp IS NOT NULL) f ON w.hour_timestamp = f.hour_timestamp
FULL OUTER JOIN (SELECT hour_timestamp, count(*) AS market_rows, avg(traffic_congestion_index) AS traffic_congestion_index,
                        avg(delivery_fee_avg_vnd) AS delivery_fee_avg_vnd
                 FROM processed_market WHERE hour_timestamp IS NOT NULL GROUP BY hour_timestamp) m
  ON coalesce(w.hour_timestamp, f.hour_timestamp) = m.hour_timestamp
"""

ORDERS_WITHOUT_CONTEXT_SQL = LAYERS_SQL + """
SELECT o.hour_timestamp, o.orders,
       coalesce(o.hour_timestamp IN (SELECT hour_timestamp FROM processed_weather WHERE hour_timestamp IS NOT NULL), false) AS has_weather,
       coalesce(o.hour_timestamp IN (SELECT hour_timestamp FROM processed_market WHERE hour_timestamp IS NOT NULL), false) AS has_market
FROM (SELECT hour_timestamp, count(*) AS orders FROM processed_orders GROUP BY hour_timestamp) o
WHERE NOT (has_weather AND has_market)
"""

DUPLICATE_CONTEXT_HOURS_SQL = LAYERS_SQL + """
SELECT 'weather' AS source, hour_timestamp, count(*) AS row_count FROM processed_weather
WHERE hour_timestamp IS NOT NULL GROUP BY hour_timestamp HAVING count(*) > 1
UNION ALL
SELECT 'market' AS source, hour_timestamp, count(*) AS row_count FROM processed_market
WHERE hour_timestamp IS NOT NULL GROUP BY hour_timestamp HAVING count(*) > 1
"""

LAYER_ROW_COUNTS_SQL = LAYERS_SQL + """
SELECT 'processed_weather' AS layer, count(*) AS row_count FROM processed_weather
UNION ALL SELECT 'processed_orders', count(*) FROM processed_orders
UNION ALL SELECT 'cleaned_flood', count(*) FROM cleaned_flood
UNION ALL SELECT 'flood_point_hour', count(*) FROM flood_point_hour
UNION ALL SELECT 'processed_market', count(*) FROM processed_market
UNION ALL SELECT 'enriched_market', count(*) FROM enriched_market
UNION ALL SELECT 'final_features', count(*) FROM final_features
"""

VALIDATE_ORDERS_SQL = """
WITH per_id AS (
  SELECT id, count(*) AS n,
         sum(CASE WHEN createdAt IS NULL OR deliveredAt IS NULL OR expectedDeliveryTime IS NULL THEN 1 ELSE 0 END) AS t,
         sum(CASE WHEN senderLat IS NULL OR senderLng IS NULL OR receiverLat IS NULL OR receiverLng IS NULL THEN 1 ELSE 0 END) AS c
  FROM deliveries GROUP BY id
),
exact AS (
  SELECT DISTINCT id FROM (
    SELECT id, count(*) AS k FROM deliveries
    GROUP BY id, createdAt, deliveredAt, expectedDeliveryTime, mdh, package_name, orderStatus, senderAddress,
             senderLat, senderLng, receiverAddress, receiverLat, receiverLng, shippingDistance, shipper, weight,
             serviceType, image
  ) WHERE k > 1
)
SELECT id, 'repeated_id' AS problem, n AS row_count FROM per_id WHERE n > 1
UNION ALL SELECT p.id, 'exact_repeat', p.n FROM per_id p JOIN exact e ON p.id IS NOT DISTINCT FROM e.id
UNION ALL SELECT id, 'missing_time', CAST(t AS BIGINT) FROM per_id WHERE t > 0
UNION ALL SELECT id, 'missing_coordinates', CAST(c AS BIGINT) FROM per_id WHERE c > 0
"""

FLOOD_CATALOG_PROFILE_SQL = """
SELECT 'nominal_severity' AS dimension, nominal_severity AS value, count(*) AS count FROM flood_points GROUP BY nominal_severity
UNION ALL
SELECT 'district', district, count(*) FROM flood_points GROUP BY district
"""

ETA_DELTA_FEED_SQL = f"""
SELECT submission_id, order_id, distance, current_context, {_r('original_eta', 1)} AS original_eta,
       {_r('weather_adaptive_eta', 1)} AS adaptive_eta, {_r('weather_adaptive_eta - original_eta', 1)} AS eta_delta,
       timezone('UTC', received_at) AS received_at
FROM eta_submissions ORDER BY received_at DESC, submission_id DESC
"""

TRAIN_TEST_SPLIT_SQL = LAYERS_SQL + """
SELECT id, serviceType, training_context AS context_segment,
       CASE WHEN ('0x' || substr(md5(id), 1, 8))::BIGINT % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM express
WHERE actual_duration_min <= 1440
  AND ((serviceType = '3h' AND actual_duration_min <= 240) OR (serviceType = '5h' AND actual_duration_min <= 360))
"""

TRAINING_GATE_SQL = LAYERS_SQL + """
SELECT s.serviceType, c.context_segment, coalesce(n.segment_rows, 0) AS segment_rows,
       coalesce(n.segment_rows, 0) >= 50 AS passes_gate
FROM (VALUES ('3h'), ('5h')) s(serviceType)
CROSS JOIN (VALUES ('normal'), ('flood_only')) c(context_segment)
LEFT JOIN (
  SELECT serviceType, training_context AS context_segment, count(*) AS segment_rows FROM express
  WHERE actual_duration_min <= 1440
    AND ((serviceType = '3h' AND actual_duration_min <= 240) OR (serviceType = '5h' AND actual_duration_min <= 360))
  GROUP BY ALL
) n ON n.serviceType = s.serviceType AND n.context_segment = c.context_segment
"""

ETA_FEATURE_TABLE_SQL = LAYERS_SQL + """
SELECT id, serviceType, training_context AS context_segment, shippingDistance / 1000 AS shipping_km,
       traffic_congestion_index * traffic_congestion_index AS traffic_penalty, flood_avg_severity AS flood_severity,
       (CASE WHEN flood_avg_depth_cm > 0 THEN 1 ELSE 0 END * is_peak_hour)::INTEGER AS flood_peak_interaction,
       is_peak_hour::INTEGER AS is_peak_hour, actual_duration_min AS label
FROM express
WHERE actual_duration_min <= 1440
  AND ((serviceType = '3h' AND actual_duration_min <= 240) OR (serviceType = '5h' AND actual_duration_min <= 360))
  AND shippingDistance IS NOT NULL AND NOT isnan(shippingDistance)
  AND traffic_congestion_index IS NOT NULL AND NOT isnan(traffic_congestion_index)
  AND flood_avg_severity IS NOT NULL AND NOT isnan(flood_avg_severity)
"""

FLATTEN_WEATHER_RESPONSES_SQL = """
WITH ok AS (
  SELECT response_id, fetched_at, body::JSON AS j,
         strftime(timezone('UTC', fetched_at) + INTERVAL 7 HOUR, '%Y-%m-%dT%H:00') AS fetch_hour
  FROM weather_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
parts AS (
  SELECT response_id, fetched_at,
         TRY_CAST(json_extract(j, '$.current_weather.temperature') AS DOUBLE) AS temperature,
         TRY_CAST(json_extract(j, '$.current_weather.weathercode') AS INTEGER) AS weathercode,
         TRY_CAST(json_extract(j, '$.hourly.time') AS VARCHAR[]) AS times,
         TRY_CAST(json_extract(j, '$.hourly.precipitation') AS DOUBLE[]) AS precip,
         fetch_hour
  FROM ok
),
located AS (SELECT *, coalesce(list_position(times, fetch_hour), 0) AS pos FROM parts)
SELECT response_id, timezone('UTC', fetched_at) AS "timestamp", """ + _r("temperature", 1) + """ AS temp,
       CASE WHEN pos = 0 THEN 0.0 ELSE """ + _r("precip[pos]", 2) + """ END AS prcp_mm, weathercode AS coco_code
FROM located
WHERE temperature IS NOT NULL AND weathercode IS NOT NULL AND times IS NOT NULL AND precip IS NOT NULL
  AND (pos = 0 OR precip[pos] IS NOT NULL)
"""

_KEPT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["deliveredAt", "orderStatus"]
    + [c.strip() for c in ("createdAt, expectedDeliveryTime, " + _ORDER_REST).split(",") if c.strip() not in ("orderStatus",)]
)

UPSERT_FINAL_FEATURES_SQL = (
    "\nWITH\nkept_deliveries AS (\n  SELECT * EXCLUDE (k) FROM (\n    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    + _KEPT_ORDER
    + ") AS k FROM deliveries\n  ) WHERE k = 1\n),\n"
    + LAYERS_SQL.replace("\nWITH\n", "", 1).replace("  FROM deliveries\n", "  FROM kept_deliveries\n", 1)
    + f"SELECT {_FINAL_COLUMNS} FROM final_features"
)

FLOOD_PRONE_AREA_LATENESS_SQL = LAYERS_SQL + f"""
, prone AS (
  SELECT DISTINCT floor(latitude * 100) / 100 AS cell_lat, floor(longitude * 100) / 100 AS cell_lng FROM flood_points
)
SELECT coalesce(p.cell_lat IS NOT NULL, false) AS flood_prone_area, e.risk_segment, count(*) AS orders,
       {_r('avg(e.delay_min)', 2)} AS avg_delay_min, {_r('sum(e.is_late) / count(*) * 100', 2)} AS late_rate_pct
FROM express e
LEFT JOIN prone p ON floor(e.receiverLat * 100) / 100 = p.cell_lat AND floor(e.receiverLng * 100) / 100 = p.cell_lng
GROUP BY ALL
"""


def _unit_sql(expr: str, saturation: float) -> str:
    return f"least(greatest(coalesce({expr}, 0.0) / {saturation}, 0.0), 1.0)"


_HOURLY_SELECT = HOURLY_CONTEXT_SQL[len(LAYERS_SQL):]

WEATHER_IMPACT_SCORE_SQL = LAYERS_SQL + f"""
, hourly AS ({_HOURLY_SELECT}),
parts AS (
  SELECT hour_timestamp, prcp_mm, flood_avg_depth_cm, traffic_congestion_index,
         {_unit_sql('prcp_mm', 20.0)} AS r, {_unit_sql('flood_avg_depth_cm', 50.0)} AS f,
         {_unit_sql('traffic_congestion_index', 10.0)} AS t
  FROM hourly
),
scored AS (
  SELECT *, {_r('100.0 * (0.4 * r + 0.35 * f + 0.25 * t)', 1)} AS impact_score FROM parts
)
SELECT hour_timestamp, prcp_mm, flood_avg_depth_cm, traffic_congestion_index,
       {_r('r', 4)} AS rain_component, {_r('f', 4)} AS flood_component, {_r('t', 4)} AS traffic_component,
       impact_score,
       CASE WHEN impact_score < 25 THEN 'low' WHEN impact_score < 50 THEN 'moderate'
            WHEN impact_score < 75 THEN 'high' ELSE 'severe' END AS impact_level
FROM scored
"""

ESTIMATED_DRIVER_INCOME_SQL = LAYERS_SQL + f"""
, priced AS (
  SELECT id, serviceType, economic_context AS context_segment, shippingDistance / 1000 AS shipping_km,
         actual_duration_min, traffic_congestion_index, prcp_mm, flood_avg_depth_cm,
         {_r(f"delivery_fee_avg_vnd * CASE {_CONGESTION_CASE} WHEN 'gridlock' THEN 1.5 WHEN 'heavy' THEN 1.3 WHEN 'congested' THEN 1.1 ELSE 1.0 END * CASE WHEN rain_flag = 1 THEN 1.2 ELSE 1.0 END", 0)} AS income
  FROM segmented
)
SELECT id, serviceType, context_segment, shipping_km, actual_duration_min, income AS estimated_driver_income_vnd,
       {_r('CASE WHEN shipping_km > 0 THEN income / shipping_km END', 2)} AS income_per_km,
       {_r('CASE WHEN actual_duration_min > 0 THEN income / actual_duration_min END', 2)} AS income_per_min,
       {_r(f"100.0 * (0.35 * {_unit_sql('shipping_km', 20.0)} + 0.25 * {_unit_sql('traffic_congestion_index', 10.0)} + 0.2 * {_unit_sql('prcp_mm', 20.0)} + 0.2 * {_unit_sql('flood_avg_depth_cm', 50.0)})", 1)} AS route_difficulty_score
FROM priced
"""

LIVE_FLOOD_HEATMAP_SQL = LAYERS_SQL + f"""
, cells AS (
  SELECT date_trunc('hour', "timestamp") AS window_start, floor(lat * 100) / 100 AS cell_lat,
         floor(lng * 100) / 100 AS cell_lng, count(*) AS reports, {_r('avg(depth_cm)', 2)} AS avg_depth_cm,
         max(depth_cm) AS max_depth_cm
  FROM cleaned_flood WHERE "timestamp" IS NOT NULL GROUP BY ALL
),
catalog AS (
  SELECT floor(latitude * 100) / 100 AS cell_lat, floor(longitude * 100) / 100 AS cell_lng, count(*) AS catalog_points,
         max(CASE nominal_severity WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 END) AS rank
  FROM flood_points GROUP BY ALL
)
SELECT c.window_start, c.cell_lat, c.cell_lng, c.reports, c.avg_depth_cm, c.max_depth_cm,
       CASE WHEN c.max_depth_cm IS NULL THEN NULL WHEN c.max_depth_cm < 10 THEN 'low'
            WHEN c.max_depth_cm < 30 THEN 'medium' ELSE 'high' END AS intensity_level,
       coalesce(k.catalog_points, 0) AS catalog_points,
       CASE k.rank WHEN 3 THEN 'high' WHEN 2 THEN 'medium' WHEN 1 THEN 'low' END AS catalog_severity
FROM cells c LEFT JOIN catalog k ON c.cell_lat = k.cell_lat AND c.cell_lng = k.cell_lng
"""


_NEAR = (
    "2 * 6371000 * asin(least(1.0, sqrt(pow(sin(radians(f.lat - e.{end}Lat) / 2), 2) "
    "+ cos(radians(e.{end}Lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lng - e.{end}Lng) / 2), 2)))) <= 1000"
)

LOCAL_FLOOD_LATENESS_SQL = LAYERS_SQL + f"""
, placed AS (
  SELECT e.*, CASE
    WHEN EXISTS (SELECT 1 FROM cleaned_flood f WHERE f.hour_timestamp = e.hour_timestamp
                 AND ({_NEAR.format(end='sender')} OR {_NEAR.format(end='receiver')})) THEN 'near'
    WHEN has_flood = 1 THEN 'elsewhere' ELSE 'none' END AS flood_proximity
  FROM express e
)
SELECT flood_proximity, count(*) AS orders, {_r('avg(delay_min)', 2)} AS avg_delay_min, {_late_rate()} AS late_rate_pct
FROM placed GROUP BY flood_proximity
"""


def _area_sql(end: str) -> str:
    down = lambda c: f"printf('%.2f', floor(CAST({c} AS DECIMAL(20,12)) * 100) / 100)"
    return f"{down(end + 'Lat')} || ',' || {down(end + 'Lng')}"


ROUTE_FEATURE_STORE_SQL = LAYERS_SQL + f"""
SELECT {_area_sql('sender')} AS from_area, {_area_sql('receiver')} AS to_area, spatial_context AS context_segment,
       count(*) AS orders, avg(actual_duration_min) AS avg_duration_min, avg(shippingDistance) AS avg_distance_m,
       avg(shippingDistance / actual_duration_min) AS avg_efficiency
FROM segmented
WHERE actual_duration_min > 0 AND shippingDistance IS NOT NULL AND senderLat IS NOT NULL AND senderLng IS NOT NULL
  AND receiverLat IS NOT NULL AND receiverLng IS NOT NULL
GROUP BY ALL
"""

CANCELLATION_BY_CONTEXT_SQL = LAYERS_SQL + f"""
SELECT economic_context AS context_segment, count(*) AS orders,
       count(*) FILTER (lower(trim(orderStatus)) = 'cancelled') AS cancelled,
       {_r("100 * count(*) FILTER (lower(trim(orderStatus)) = 'cancelled') / count(*)", 2)} AS cancellation_rate_pct
FROM segmented GROUP BY economic_context
"""

RAINY_DAY_INCENTIVES_SQL = LAYERS_SQL + """
, incomes AS (SELECT economic_context AS context_segment, avg(income_per_min) AS income_per_min FROM segmented GROUP BY ALL)
SELECT context_segment, income_per_min,
       CASE WHEN income_per_min > 0 AND normal > 0 THEN greatest(1.0, 0.9 * normal / income_per_min) END AS required_multiplier
FROM incomes, (SELECT max(income_per_min) AS normal FROM incomes WHERE context_segment = 'normal')
"""

DRIVER_WORKDAYS_SQL = LAYERS_SQL + f"""
, road AS (
  SELECT DISTINCT id, createdAt, deliveredAt, shipper, hour_timestamp
  FROM processed_orders JOIN (SELECT id, max(deliveredAt) AS deliveredAt FROM processed_orders GROUP BY id) USING (id, deliveredAt)
  WHERE shipper IS NOT NULL AND deliveredAt > createdAt AND epoch_us(deliveredAt) - epoch_us(createdAt) <= 86400000000),
marked AS (
  SELECT *, coalesce(createdAt > max(deliveredAt) OVER (PARTITION BY shipper ORDER BY createdAt, deliveredAt, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS apart
  FROM road),
tours AS (
  SELECT shipper, min(createdAt) AS a, max(deliveredAt) AS b
  FROM (SELECT *, sum(apart::INT) OVER (PARTITION BY shipper ORDER BY createdAt, deliveredAt, id ROWS UNBOUNDED PRECEDING) AS tour FROM marked)
  GROUP BY shipper, tour),
hours AS (
  SELECT shipper, a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_timestamp FROM tours),
busy AS (
  SELECT shipper, hour_timestamp::DATE AS work_date, sum(us) / 6e7 AS busy_min, sum(CASE WHEN has_flood = 1 THEN us ELSE 0 END) / 6e7 AS flooded_busy_min
  FROM (SELECT *, epoch_us(least(b, hour_timestamp + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour_timestamp)) AS us FROM hours)
  LEFT JOIN flood_hourly USING (hour_timestamp) GROUP BY ALL),
delivered AS (
  SELECT shipper, deliveredAt::DATE AS work_date, count(*) AS trips, sum(coalesce(delivery_fee_avg_vnd, 0)) AS income
  FROM road LEFT JOIN ({_HOURLY_SELECT}) USING (hour_timestamp) GROUP BY ALL)
SELECT shipper, work_date, coalesce(trips, 0) AS trips, coalesce(busy_min, 0) AS busy_min, coalesce(flooded_busy_min, 0) AS flooded_busy_min,
       coalesce(income, 0)::DOUBLE AS income_vnd, CASE WHEN busy_min > 0 THEN coalesce(income, 0) / busy_min END AS income_per_busy_min
FROM busy FULL JOIN delivered USING (shipper, work_date)
"""
