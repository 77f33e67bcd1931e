"""How likely an express order is to arrive late, judged when it is created.

A logistic regression over the order's distance, weight and service, the local
hour and weekday, and the rain, flood and traffic of that hour. A missing value
counts as 0 and sets a flag of its own, so every order gets a probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.functions import labels as L

#: Measures known at creation that may be missing.
MEASURES = (
    "shippingDistance", "weight", "prcp_mm", "flood_avg_depth_cm", "flood_avg_severity",
    "traffic_congestion_index", "avg_vehicle_speed_kmh", "active_delivery_vehicles", "road_incidents",
)

#: Probabilities stay this far from 0 and 1.
MARGIN = 1e-6


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("double")


def creation_features() -> dict[str, Column]:
    """The model's inputs by name, none of them missing."""
    rain, flood = _flag(F.col("prcp_mm") > 0), _flag(F.col("has_flood") == 1)
    out = {"is_5h": _flag(F.col("serviceType") == "5h"), "rain": rain, "heavy_rain": _flag(F.col("is_heavy_rain") == 1), "flood": flood, "rain_and_flood": rain * flood}
    for c in MEASURES:
        value = F.col(c).cast("double")
        # Beyond this bound lie only faulty values; NaN counts as larger than any number.
        known = F.coalesce(F.abs(value) < 1e9, F.lit(False))
        out[f"known_{c}"] = known.cast("double")
        out[f"value_{c}"] = F.when(known, value).otherwise(0.0)
    out |= {f"hour_{h}": _flag(F.col("order_hour") == h) for h in range(24)}
    return out | {f"weekday_{d}": _flag(F.col("order_dow") == d) for d in range(1, 8)}


def express_rows(features: DataFrame) -> DataFrame:
    """Express orders whose delay is known, with the model's inputs."""
    inputs = [column.alias(name) for name, column in creation_features().items()]
    return features.where(L.is_express() & F.col("delay_min").isNotNull()).select("id", "serviceType", "is_late", *inputs)


def fit(rows: DataFrame, penalty: float = 1e-3) -> PipelineModel:
    """Learn from ``express_rows``.

    One late and one punctual order without any known measure are added, so that
    a model also comes out of no orders, or of orders that were all in time.
    """
    names = list(creation_features())
    blank = rows.sparkSession.range(2).select(F.col("id").cast("int").alias("is_late"), *[F.lit(0.0).alias(n) for n in names])
    training = rows.select("is_late", *names).union(blank).persist()
    regression = LogisticRegression(featuresCol="inputs", labelCol="is_late", regParam=penalty, maxIter=50)
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="inputs"), regression]).fit(training)
    training.unpersist()
    return model


def late_probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``id``, ``serviceType``, ``is_late`` and ``late_probability`` of ``express_rows``."""
    late = vector_to_array("probability")[1]
    return model.transform(rows).select("id", "serviceType", "is_late", F.least(F.greatest(late, F.lit(MARGIN)), F.lit(1 - MARGIN)).alias("late_probability"))
