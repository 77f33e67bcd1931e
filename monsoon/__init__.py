"""Weather-aware last-mile delivery analytics on Spark.

The package cleans order, weather, flood and market feeds, joins them by local
hour into one feature table, reports on lateness, driver income and route
efficiency, trains delivery-time models per service and flood context, and
scores live orders with Structured Streaming.

Layout:

* ``functions``  -- Column builders (time parsing, labels, segments, geometry).
* ``operators``  -- DataFrame -> DataFrame transformations (cleaning, roll-ups,
  joins, reports, models, data-quality checks).
* ``sources``    -- table readers, typed CSV scans, Parquet/CSV sinks, topics.
* ``plans``      -- end-to-end jobs and one callable per named query.
* ``streaming``  -- Structured Streaming decoders, joins, scoring and ingest.
"""

__all__ = ["config"]
