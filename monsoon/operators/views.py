"""SQL access to the segmented feature table.

Analysts who prefer SQL get two temporary views over ``final_features``:
``operations_by_context`` carries the economic context and ``routes_by_context`` the
spatial context, each as ``context_segment``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monsoon.functions import labels as L

OPERATIONS_VIEW = "operations_by_context"
SPATIAL_VIEW = "routes_by_context"


def register_segment_views(features: DataFrame) -> None:
    features.withColumn("context_segment", L.economic_context()).createOrReplaceTempView(OPERATIONS_VIEW)
    features.withColumn("context_segment", L.spatial_context()).createOrReplaceTempView(SPATIAL_VIEW)


def sql_report(spark: SparkSession, features: DataFrame, sql: str) -> DataFrame:
    register_segment_views(features)
    return spark.sql(sql)
