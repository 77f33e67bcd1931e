"""Weather, rain, congestion and segment labels as Column expressions.

The analysis uses several segmentations of the same orders. They disagree on
purpose (each report asks a different question), so each has its own builder.
In every one the first matching branch wins and a NULL condition is false.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from monsoon import config

# Weather condition codes 1-27 of the station feed and their labels, in code order.
CONDITION_LABELS = {
    1: "Clear", 2: "Fair", 3: "Cloudy", 4: "Overcast", 5: "Foggy", 6: "Freezing Fog",
    7: "Light Rain", 8: "Rain", 9: "Heavy Rain", 10: "Freezing Rain",
    11: "Heavy Freezing Rain", 12: "Sleet", 13: "Heavy Sleet", 14: "Light Snowfall",
    15: "Snowfall", 16: "Heavy Snowfall", 17: "Rain Shower", 18: "Heavy Rain Shower",
    19: "Sleet Shower", 20: "Heavy Sleet Shower", 21: "Snow Shower",
    22: "Heavy Snow Shower", 23: "Lightning", 24: "Hail", 25: "Thunderstorm",
    26: "Heavy Thunderstorm", 27: "Storm",
}

# Condition codes that count as heavy rain whatever the measured rain:
# Light Rain, Rain, Heavy Rain, Rain Shower, Heavy Rain Shower.
HEAVY_RAIN_CODES = (7, 8, 9, 17, 18)

# Congestion index thresholds (exclusive upper bounds) and their levels.
CONGESTION_LEVELS = ((2, "free_flow"), (4, "normal"), (6, "congested"), (8, "heavy"))

# Fee multipliers by congestion level; other levels pay 1.0.
CONGESTION_FEE_MULTIPLIERS = {"gridlock": 1.5, "heavy": 1.3, "congested": 1.1}
RAIN_FEE_MULTIPLIER = 1.2

# What-if repricing of the delivery fee by economic context; others pay 1.0.
WHAT_IF_FEE_MULTIPLIERS = {"rain_flood": 1.5, "rain_only": 1.3}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def condition_label(code: Column | str) -> Column:
    """Label of a condition code; codes outside 1-27 and NULL give ``Unknown``."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(CONDITION_LABELS.items())])
    return F.coalesce(lookup[_col(code)], F.lit("Unknown"))


def heavy_rain_flag(prcp_mm: Column | str, code: Column | str) -> Column:
    """1 when more than 5 mm fell or the code is a rain code (7, 8, 9, 17, 18)."""
    heavy = (_col(prcp_mm) > config.RAIN_MM_THRESHOLD) | _col(code).isin(*HEAVY_RAIN_CODES)
    return F.when(heavy, 1).otherwise(0)


def rain_level(prcp_mm: Column | str) -> Column:
    """no_rain (NULL or 0), light (< 2.5), moderate (< 7.5), else heavy."""
    p = _col(prcp_mm)
    return (
        F.when(p.isNull() | (p == 0), "no_rain")
        .when(p < 2.5, "light")
        .when(p < 7.5, "moderate")
        .otherwise("heavy")
    )


def congestion_level(index: Column | str) -> Column:
    """Congestion level of a 0-10 index; NULL falls through to gridlock."""
    i = _col(index)
    expr = None
    for bound, label in CONGESTION_LEVELS:
        expr = F.when(i < bound, label) if expr is None else expr.when(i < bound, label)
    return expr.otherwise("gridlock")


def congestion_fee_multiplier(level: Column | str) -> Column:
    lv = _col(level)
    expr = None
    for name, factor in CONGESTION_FEE_MULTIPLIERS.items():
        expr = F.when(lv == name, factor) if expr is None else expr.when(lv == name, factor)
    return expr.otherwise(1.0)


def rain_fee_multiplier(rain_flag: Column | str) -> Column:
    return F.when(_col(rain_flag) == 1, RAIN_FEE_MULTIPLIER).otherwise(1.0)


def what_if_fee_multiplier(context: Column | str) -> Column:
    ctx = _col(context)
    expr = None
    for name, factor in WHAT_IF_FEE_MULTIPLIERS.items():
        expr = F.when(ctx == name, factor) if expr is None else expr.when(ctx == name, factor)
    return expr.otherwise(1.0)


def _is_rainy() -> Column:
    return F.col("prcp_mm") > config.RAIN_MM_THRESHOLD


def _is_flooded() -> Column:
    return F.col("has_flood") == 1


def risk_segment() -> Column:
    """Compound risk: rain is more than 5 mm, flood is a reported flood in the hour."""
    rain, flood = _is_rainy(), _is_flooded()
    return (
        F.when(rain & flood, "CRITICAL_Rain_Flood")
        .when(rain, "HIGH_Rain_Only")
        .when(flood, "STRESS_Flood_Only")
        .otherwise("NORMAL")
    )


def economic_context() -> Column:
    """Income context: rain is the heavy-rain flag, flood is a reported flood."""
    rain, flood = F.col("is_heavy_rain") == 1, _is_flooded()
    return (
        F.when(rain & flood, "rain_flood")
        .when(flood, "flood_only")
        .when(rain, "rain_only")
        .otherwise("normal")
    )


def spatial_context() -> Column:
    """Route context: rain is more than 5 mm, or a Heavy Rain / Thunderstorm label."""
    rain, flood = _is_rainy(), _is_flooded()
    labelled = F.col("condition_label").isin("Heavy Rain", "Thunderstorm")
    return (
        F.when(flood & rain, "rain_flood")
        .when(flood, "flood_only")
        .when(rain | labelled, "rain_only")
        .otherwise("normal")
    )


def has_measured_flood() -> Column:
    """1 when the hour's mean reported depth is positive, else 0."""
    return F.when(F.col("flood_avg_depth_cm") > 0, 1).otherwise(0)


def training_context() -> Column:
    """Model context: flood_only when the hour's mean depth is positive."""
    return F.when(F.col("flood_avg_depth_cm") > 0, "flood_only").otherwise("normal")


def three_way_context() -> Column:
    """Flood first, then heavy rain, else normal."""
    return (
        F.when(_is_flooded(), "flood_only")
        .when(F.col("is_heavy_rain") == 1, "rain_only")
        .otherwise("normal")
    )


def stream_context(prcp_mm: Column | str) -> Column:
    """Live label: rain above 10 mm, else normal (NULL too)."""
    return F.when(_col(prcp_mm) > config.STREAM_RAIN_MM_THRESHOLD, "rain").otherwise("normal")


def peak_hour_flag(hour: Column | str) -> Column:
    """1 for local hours 7-9 and 16-19, inclusive; else 0."""
    h = _col(hour)
    cond = None
    for lo, hi in config.PEAK_HOURS:
        part = h.between(lo, hi)
        cond = part if cond is None else cond | part
    return F.when(cond, 1).otherwise(0)


def sla_flag() -> Column:
    """1 when an express order met its service's SLA; NULL duration is not compliant."""
    d, s = F.col("actual_duration_min"), F.col("serviceType")
    cond = None
    for service, limit in config.SLA_MINUTES.items():
        part = (s == service) & (d <= limit)
        cond = part if cond is None else cond | part
    return F.when(cond, 1).otherwise(0)


def is_express() -> Column:
    """serviceType exactly one of the express services (case and spaces matter)."""
    return F.col("serviceType").isin(*config.EXPRESS_SERVICES)
