"""Parsing UTC text, shifting to local wall-clock time and hour keys.

All functions return Columns built from Spark built-ins, so they stay inside
whole-stage code generation and never raise on malformed text (ANSI mode is on
in recent Spark, where a plain ``to_timestamp`` fails on bad input).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monsoon.config import LOCAL_TZ

# Date and minute, optional seconds, a space or T between, optional trailing Z.
_FLEXIBLE_UTC = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?Z?$"
# Exactly YYYY-MM-DD HH:MM:SS.
_STRICT_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# ISO instant with optional fraction, offset +00:00 or Z.
_ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(\+00:00|Z)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_text(c: Column | str) -> Column:
    """UTC instant from ``YYYY-MM-DD HH:MM[:SS]`` text (space or T, optional Z).

    Any other text, empty or NULL gives NULL, as does an impossible date.
    """
    c = _col(c)
    date = F.regexp_extract(c, _FLEXIBLE_UTC, 1)
    minute = F.regexp_extract(c, _FLEXIBLE_UTC, 2)
    seconds = F.regexp_extract(c, _FLEXIBLE_UTC, 3)
    normal = F.concat(date, F.lit(" "), minute, F.when(seconds == "", F.lit(":00")).otherwise(seconds))
    return F.when(c.rlike(_FLEXIBLE_UTC), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_strict_utc_text(c: Column | str) -> Column:
    """UTC instant from text of exactly ``YYYY-MM-DD HH:MM:SS``; else NULL."""
    c = _col(c)
    return F.when(c.rlike(_STRICT_UTC), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_iso_utc(c: Column | str) -> Column:
    """UTC instant from ISO text ``YYYY-MM-DDTHH:MM:SS[.f]`` with ``+00:00`` or ``Z``."""
    c = _col(c)
    return F.when(c.rlike(_ISO_UTC), F.try_to_timestamp(c))


def to_local(c: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Shift a UTC instant to local wall-clock time, kept as a timestamp.

    The session time zone must be UTC (see ``config.configure``).
    """
    return F.from_utc_timestamp(_col(c), tz)


def hour_key(c: Column | str) -> Column:
    """Floor a timestamp to its hour."""
    return F.date_trunc("hour", _col(c))


def nearest_hour_key(c: Column | str) -> Column:
    """Round a timestamp to the nearest hour; half past rounds up."""
    return F.date_trunc("hour", _col(c) + F.expr("INTERVAL 30 MINUTES"))


def five_minute_slot(c: Column | str) -> Column:
    """Floor a timestamp to a multiple of five minutes (UTC)."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(300_000_000)))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (each floored to its second)."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
