"""Defaults, session settings and working folders.

Every threshold the jobs use lives here so a caller can change one without
touching the operators. The values are the business rules of the analysis.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

#: Local wall-clock zone of the city; raw times are UTC.
LOCAL_TZ = "Asia/Ho_Chi_Minh"

#: Bounding box of the city for flood reports: (lat_min, lat_max, lng_min, lng_max).
CITY_BBOX = (10.4, 11.2, 106.3, 107.1)

#: Flood report sources trusted without a verified flag.
TRUSTED_SOURCES = ("iot", "station")

#: Express services: three-hour and five-hour delivery.
EXPRESS_SERVICES = ("3h", "5h")

#: SLA limit in minutes per express service.
SLA_MINUTES = {"3h": 240, "5h": 360}

#: Longest duration (minutes) kept for training; one day.
MAX_TRAINING_DURATION_MIN = 1440

#: Segments with fewer training rows than this are not trained.
MIN_SEGMENT_ROWS = 50

#: Local hours counted as peak traffic: 7-9 and 16-19, both inclusive.
PEAK_HOURS = ((7, 9), (16, 19))

#: Rain (mm in the hour) above which an hour counts as rainy in the risk segments.
RAIN_MM_THRESHOLD = 5.0

#: Rain (mm) above which the live stream labels a reading as ``rain``.
STREAM_RAIN_MM_THRESHOLD = 10.0

#: Half-width of the live order/weather join, seconds.
STREAM_JOIN_SECONDS = 600

#: Event-time watermark of both live topics.
STREAM_WATERMARK = "10 minutes"

#: Salts of the live join: orders spread over this many keys per time bucket,
#: readings are copied to each. Raise it with the live order rate through the
#: session setting ``monsoon.stream.join.salts``; each copy of a reading is join state.
STREAM_JOIN_SALTS = 2

#: Speeds of a delivery motorbike on dry and on flooded streets, km/h.
DRY_KMH = 25.0
FLOODED_KMH = 5.0

#: Context tables (one row per hour or so) are broadcast to the order table when
#: their checked row count is at most this (57 years of hourly rows); otherwise
#: the join shuffles on the hour key.
MAX_BROADCAST_CONTEXT_ROWS = 500_000


@dataclass(frozen=True)
class EtaParams:
    """Elastic-net settings of the delivery-time regression."""

    reg_param: float = 0.1
    elastic_net_param: float = 0.5
    holdout_modulus: int = 5


SESSION_SETTINGS = {
    # Raw times are UTC instants; every job computes in UTC and shifts explicitly.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on; returns the session.

    Listing many partition folders (the date-partitioned feature table) runs
    as one Spark job with at most one task per core, not one per folder.
    """
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    cores = max(8, spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session's checkpoint setting. Only a local session without one
    gets a fresh temporary folder; a cluster session must name its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running jobs"
        )
    local = tempfile.mkdtemp(prefix="monsoon-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    path = os.path.join(shared_dir(spark), "monsoon", job, uuid.uuid4().hex[:12])
    return path
