"""Reports over ``final_features`` and the enriched market layer.

Every report is a grouped aggregate on a handful of low-cardinality keys, so
Spark runs it as a map-side partial aggregate plus a tiny final aggregate; the
only other shuffle is the final sort of a few rows. Means skip NULL, ratio
measures are means of per-order ratios, and rounding (half away from zero)
happens after aggregation. Sorted reports break ties on their group keys so
the order is fully determined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.functions import labels as L
from monsoon.operators.flood import cell_of
from monsoon.functions.numeric import round_half_up, haversine_m, pearson, ratio_skipping_zero


#: Order status of a cancelled delivery, in lower case.
CANCELLED = "cancelled"


def _pct(part, whole):
    return round_half_up(part / whole * 100, 2)


def _late_rate():
    return _pct(F.sum("is_late"), F.count(F.lit(1)))


def _income_per_min(fee="delivery_fee_avg_vnd"):
    fee_col = F.col(fee) if isinstance(fee, str) else fee
    return F.avg(ratio_skipping_zero(fee_col, F.col("actual_duration_min")))


def express(features: DataFrame) -> DataFrame:
    return features.filter(L.is_express())


def rain_impact(features: DataFrame) -> DataFrame:
    """Express lateness by service and rain level."""
    return (
        express(features)
        .groupBy("serviceType", "rain_level")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            round_half_up(F.avg("delay_min"), 2).alias("avg_delay_min"),
            _late_rate().alias("late_rate_percentage"),
            round_half_up(F.avg("prcp_mm"), 2).alias("avg_actual_prcp"),
        )
        .orderBy("serviceType", "avg_delay_min", "rain_level")
    )


def compound_risk(features: DataFrame) -> DataFrame:
    """Late probability of express orders under rain, flood, both or neither."""
    return (
        express(features)
        .groupBy(L.risk_segment().alias("risk_segment"))
        .agg(
            F.count(F.lit(1)).alias("order_volume"),
            round_half_up(F.avg("delay_min"), 2).alias("avg_delay_min"),
            round_half_up(F.avg("traffic_congestion_index"), 2).alias("avg_traffic_index"),
            _late_rate().alias("late_probability_pct"),
        )
        .orderBy(F.desc("late_probability_pct"), "risk_segment")
    )


def late_hotspots(features: DataFrame) -> DataFrame:
    """Late express orders by service and rain level with the hour's mean flood severity."""
    return (
        express(features)
        .filter(F.col("is_late") == 1)
        .groupBy("serviceType", "rain_level")
        .agg(
            F.count(F.lit(1)).alias("late_order_count"),
            round_half_up(F.avg("flood_avg_severity"), 2).alias("avg_flood_severity_at_delivery"),
        )
        .orderBy(F.desc("late_order_count"), "serviceType", "rain_level")
    )


def income_penalty(features: DataFrame) -> DataFrame:
    """Income per minute, delivery time and traffic by economic context, all services."""
    return (
        features.groupBy(L.economic_context().alias("context_segment"))
        .agg(
            F.count(F.lit(1)).alias("order_volume"),
            round_half_up(F.avg("actual_duration_min"), 2).alias("avg_time_mins"),
            round_half_up(_income_per_min(), 2).alias("income_per_min_raw"),
            round_half_up(F.avg("traffic_congestion_index"), 2).alias("avg_traffic"),
        )
        .orderBy(F.desc("income_per_min_raw"), "context_segment")
    )


def pricing_what_if(features: DataFrame) -> DataFrame:
    """Income per minute before and after repricing the fee in rainy contexts."""
    ctx = L.economic_context()
    repriced = F.col("delivery_fee_avg_vnd") * L.what_if_fee_multiplier(ctx)
    return (
        features.groupBy(ctx.alias("context_segment"))
        .agg(
            round_half_up(_income_per_min(), 2).alias("old_income_min"),
            round_half_up(_income_per_min(repriced), 2).alias("new_income_min"),
        )
        .orderBy("context_segment")
    )


def cancellation_by_context(features: DataFrame) -> DataFrame:
    """Cancelled orders of all services by economic context; a missing status is not cancelled."""
    cancelled = F.count_if(F.lower(F.trim("orderStatus")) == CANCELLED)
    counted = features.groupBy(L.economic_context().alias("context_segment")).agg(F.count("*").alias("orders"), cancelled.alias("cancelled"))
    return counted.withColumn("cancellation_rate_pct", _pct(F.col("cancelled"), F.col("orders")))


def rainy_day_incentives(features: DataFrame, share: float = 0.9) -> DataFrame:
    """The smallest fee multiplier, at least 1, that brings a context's income per minute to ``share`` of the normal one."""
    incomes = features.groupBy(L.economic_context().alias("context_segment")).agg(_income_per_min().alias("income_per_min"))
    normal = F.max(F.when(F.col("context_segment") == "normal", F.col("income_per_min"))).over(Window.partitionBy(F.lit(1)))
    needed = F.when((F.col("normal") > 0) & (F.col("income_per_min") > 0), F.greatest(F.lit(1.0), F.try_divide(share * F.col("normal"), F.col("income_per_min"))))
    return incomes.withColumn("normal", normal).select("context_segment", "income_per_min", needed.alias("required_multiplier"))


def _positive_duration(features: DataFrame) -> DataFrame:
    return features.filter(F.col("actual_duration_min") > 0)


def _efficiency():
    return F.avg(F.col("shippingDistance") / F.col("actual_duration_min"))


def route_summary(features: DataFrame) -> DataFrame:
    """Volume, distance (metres), duration, metres per minute and traffic by spatial context."""
    return (
        _positive_duration(features)
        .groupBy(L.spatial_context().alias("context_segment"))
        .agg(
            F.count(F.lit(1)).alias("volume"),
            round_half_up(F.avg("shippingDistance"), 2).alias("avg_distance_km"),
            round_half_up(F.avg("actual_duration_min"), 2).alias("avg_duration_min"),
            round_half_up(_efficiency(), 4).alias("avg_efficiency"),
            round_half_up(F.avg("traffic_congestion_index"), 2).alias("avg_traffic"),
        )
        .orderBy(F.desc("avg_efficiency"), "context_segment")
    )


def route_distance(features: DataFrame) -> DataFrame:
    """Mean shipping distance (metres) per spatial context, with no duration filter."""
    return (
        features.groupBy(L.spatial_context().alias("context_segment"))
        .agg(round_half_up(F.avg("shippingDistance"), 2).alias("avg_distance_km"))
        .orderBy("context_segment")
    )


def route_duration(features: DataFrame) -> DataFrame:
    """Mean positive delivery duration per spatial context."""
    return (
        _positive_duration(features)
        .groupBy(L.spatial_context().alias("context_segment"))
        .agg(round_half_up(F.avg("actual_duration_min"), 2).alias("avg_duration_min"))
        .orderBy("context_segment")
    )


def route_efficiency(features: DataFrame) -> DataFrame:
    """Mean metres per minute per spatial context over positive durations."""
    return (
        _positive_duration(features)
        .groupBy(L.spatial_context().alias("context_segment"))
        .agg(round_half_up(_efficiency(), 4).alias("efficiency"))
        .orderBy("context_segment")
    )


def severity_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation of the hour's mean flood severity and delivery duration."""
    return features.filter(F.col("has_flood") == 1).agg(
        round_half_up(pearson("flood_avg_severity", "actual_duration_min"), 3).alias("corr_severity_duration")
    )


def congestion_distribution(enriched_market: DataFrame) -> DataFrame:
    """Enriched market snapshots per congestion level."""
    return (
        enriched_market.groupBy("congestion_level")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "congestion_level")
    )


def fees_by_congestion(enriched_market: DataFrame) -> DataFrame:
    """Mean base fee, adjusted fee and fuel cost per km by congestion level (unrounded)."""
    return (
        enriched_market.groupBy("congestion_level")
        .agg(
            F.avg("delivery_fee_avg_vnd").alias("avg_base_fee"),
            F.avg("adjusted_delivery_fee_vnd").alias("avg_adjusted_fee"),
            F.avg("fuel_cost_per_km_vnd").alias("avg_fuel_cost_km"),
        )
        .orderBy(F.desc("avg_adjusted_fee"), "congestion_level")
    )


def final_features_sample(features: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows ordered by id, then every other column, NULL first.

    Spark plans ``orderBy(...).limit(n)`` as a per-partition top-n followed by a
    merge, so the slice costs one pass over the table and no full sort.
    """
    order = [F.col("id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in features.columns if c != "id"
    ]
    return features.orderBy(*order).limit(n)


def delay_quantiles_by_segment(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 delay of express orders per service and risk segment.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a hot
    segment is summarised in each task before the shuffle; its rank error is
    about 1/accuracy of the group size.
    """
    q = F.percentile_approx("delay_min", [0.5, 0.9, 0.99], accuracy)
    return (
        express(features)
        .groupBy("serviceType", L.risk_segment().alias("risk_segment"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "serviceType", "risk_segment", "orders",
            F.col("q")[0].alias("p50_delay_min"),
            F.col("q")[1].alias("p90_delay_min"),
            F.col("q")[2].alias("p99_delay_min"),
        )
    )


def active_shippers_by_day(orders: DataFrame) -> DataFrame:
    """Orders and distinct active shippers per local day.

    Distinct shippers are counted with a two-level aggregate: (day, shipper)
    pairs first, partially aggregated in each task so the hot shipper collapses
    to one row per task, then pairs per day. The pair set is small (days times
    active shippers), so the count is exact at no more cost than a sketch.
    """
    pairs = orders.groupBy(F.to_date("createdAt").alias("order_date"), "shipper").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return pairs.groupBy("order_date").agg(
        F.sum("rows").alias("orders"),
        F.count("shipper").alias("active_shippers"),
    )


def shipper_income_by_context(features: DataFrame) -> DataFrame:
    """Income per minute and volume per shipper and economic context.

    The shipper key is heavily skewed (one shipper holds a tenth of all rows);
    every measure is algebraic, so partial aggregation absorbs the hot key
    before the shuffle and no salting is needed.
    """
    return features.groupBy("shipper", L.economic_context().alias("context_segment")).agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(_income_per_min(), 2).alias("income_per_min"),
        round_half_up(F.avg("actual_duration_min"), 2).alias("avg_duration_min"),
    )


def monthly_lateness_trend(features: DataFrame) -> DataFrame:
    """Monthly express volume, delay, late rate and share of rainy-hour orders per service."""
    rainy = F.when(F.col("rain_level") != "no_rain", 1).otherwise(0)
    return (
        express(features)
        .groupBy(F.date_format("createdAt", "yyyy-MM").alias("order_month"), "serviceType")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_up(F.avg("delay_min"), 2).alias("avg_delay_min"),
            _late_rate().alias("late_rate_pct"),
            _pct(F.sum(rainy), F.count(F.lit(1))).alias("rainy_share_pct"),
        )
        .orderBy("order_month", "serviceType")
    )


def income_per_km_by_context(features: DataFrame) -> DataFrame:
    """Mean fee per kilometre by economic context, over positive distances."""
    per_km = F.when(
        (F.col("shippingDistance") > 0) & F.col("delivery_fee_avg_vnd").isNotNull(),
        F.col("delivery_fee_avg_vnd") / (F.col("shippingDistance") / 1000),
    )
    return features.groupBy(L.economic_context().alias("context_segment")).agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(F.avg(per_km), 2).alias("income_per_km"),
    )


def detour_index_by_context(features: DataFrame) -> DataFrame:
    """Mean ratio of shipping distance to the straight sender-receiver line, by spatial context."""
    straight = haversine_m("senderLat", "senderLng", "receiverLat", "receiverLng")
    coords = ["shippingDistance", "senderLat", "senderLng", "receiverLat", "receiverLng"]
    known = F.lit(True)
    for c in coords:
        known = known & F.col(c).isNotNull()
    rows = features.filter(known).select(
        L.spatial_context().alias("context_segment"), "shippingDistance", straight.alias("straight_m")
    )
    return (
        rows.filter(F.col("straight_m") > 0)
        .groupBy("context_segment")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_up(F.avg(F.col("shippingDistance") / F.col("straight_m")), 4).alias("avg_detour_index"),
        )
    )


def top_late_shippers(features: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` shippers with the most late express orders.

    The top-n is taken from the per-shipper aggregate with a bounded
    ``orderBy(...).limit(n)``; ranks are numbered on those n rows only.
    """
    per_shipper = (
        express(features)
        .filter(F.col("shipper").isNotNull())
        .groupBy("shipper")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("is_late").alias("late_orders"))
    )
    top = per_shipper.orderBy(F.desc("late_orders"), F.asc("shipper")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("late_orders"), F.asc("shipper")))
    return top.select(
        rank.cast("int").alias("rank"),
        "shipper",
        "orders",
        "late_orders",
        _pct(F.col("late_orders"), F.col("orders")).alias("late_rate_pct"),
    )


def segment_definition_crosstab(features: DataFrame) -> DataFrame:
    """Orders per combination of the five segmentations."""
    return features.groupBy(
        L.risk_segment().alias("risk_segment"),
        L.economic_context().alias("economic_context"),
        L.spatial_context().alias("spatial_context"),
        L.training_context().alias("training_context"),
        L.three_way_context().alias("three_way_context"),
    ).agg(F.count(F.lit(1)).alias("orders"))


def sla_compliance_by_segment(features: DataFrame) -> DataFrame:
    """Share of express orders within their SLA, by service and flood context."""
    return (
        express(features)
        .groupBy("serviceType", L.training_context().alias("context_segment"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(L.sla_flag()).alias("compliant_orders"))
        .withColumn("compliance_pct", _pct(F.col("compliant_orders"), F.col("orders")))
    )


def peak_hour_delay(features: DataFrame) -> DataFrame:
    """Delay and late rate of express orders in peak versus off-peak hours."""
    return (
        express(features)
        .groupBy("serviceType", L.peak_hour_flag("order_hour").alias("is_peak_hour"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_up(F.avg("delay_min"), 2).alias("avg_delay_min"),
            _late_rate().alias("late_rate_pct"),
        )
    )


def flood_prone_area_lateness(features: DataFrame, catalog_cells: DataFrame) -> DataFrame:
    """Lateness of express orders delivered into map cells holding a flood-prone point.

    ``catalog_cells`` is one row per heat-map cell with catalog points (a few
    hundred rows at most, from a catalog checked to its fixed size), so it is
    broadcast and each order finds its cell with an equi-join on the cell corner.
    """
    cells = F.broadcast(
        catalog_cells.select("cell_lat", "cell_lng", F.lit(True).alias("flood_prone_area"))
    )
    rows = express(features).select(
        "delay_min",
        "is_late",
        L.risk_segment().alias("risk_segment"),
        cell_of("receiverLat").alias("cell_lat"),
        cell_of("receiverLng").alias("cell_lng"),
    )
    joined = rows.join(cells, ["cell_lat", "cell_lng"], "left").withColumn(
        "flood_prone_area", F.coalesce("flood_prone_area", F.lit(False))
    )
    return joined.groupBy("flood_prone_area", "risk_segment").agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(F.avg("delay_min"), 2).alias("avg_delay_min"),
        _late_rate().alias("late_rate_pct"),
    )
