"""Typed CSV scans and the Parquet / CSV sinks of the processed layers."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from monsoon.schemas import CSV_FEEDS


#: CSV settings that bring every value back: quotes are doubled, an empty text is quoted
#: and a NULL is not, outer spaces and line breaks stay, and times keep their microseconds.
FEED_FORMAT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


#: What the reader takes an unquoted empty cell for, so that it differs from a quoted one:
#: U+FFFF, which Unicode keeps out of texts.
_NO_VALUE = "\uffff"


def csv_scan(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read a CSV with a header, binding columns by position to ``schema``.

    Cells that do not fit their type become NULL (permissive mode); the header
    row is skipped, not used for names, so a reordered header is ignored.
    """
    return (
        spark.read.option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .options(**options)
        .schema(schema)
        .csv(path)
    )


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet dataset at ``path``; returns ``path``.

    Existing data is never removed: writing to a path that holds data fails.
    Jobs write each run to a fresh folder, and the newest run is the current layer.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def csv_report_sink(df: DataFrame, path: str) -> str:
    """Write a one-file CSV with a header at the new path ``path``.

    Meant for reports and inspection slices only: the single file is written
    by one task, which is fine for a few thousand rows and wrong for a fact table.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return path


def csv_part_file(path: str) -> str | None:
    """The data file of a one-file CSV written by ``csv_report_sink`` (local paths)."""
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    return parts[0] if parts else None


def csv_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one of the four raw CSV feeds (``deliveries``, ``weather_hourly``,
    ``flood_reports``, ``market_snapshots``) with its fixed schema."""
    return csv_scan(spark, path, CSV_FEEDS[feed], **FEED_FORMAT, nullValue=_NO_VALUE)


def csv_feed_sink(df: DataFrame, path: str, feed: str) -> str:
    """Write a raw table as the CSV feed that ``csv_feed`` reads back unchanged, one file per task.

    A file with line breaks in its values is read by one task, so large tables need many files.
    """
    columns = [df[field.name].cast(field.dataType) for field in CSV_FEEDS[feed]]
    df.select(*columns).write.mode("errorifexists").options(**FEED_FORMAT).csv(path)
    return path
