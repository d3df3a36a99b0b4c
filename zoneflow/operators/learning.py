"""Models over the zone-hour feature tables (Spark ML, trained distributed).

Scenarios are split into folds by a hash of their id.  Each fold is scored
by a model trained on all the other folds, so every row gets an
out-of-sample prediction and nothing of a scored day leaks into its model.
Missing feature values are read as 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.session import materialize

# Scenarios are split into this many folds.
FOLDS = 5
SEED = 7

# Predictors of the congestion label.  The peak occupancy ratio defines the
# label, so it is left out; everything else a zone-hour row carries is used.
LABEL_FEATURES = ["count", "density", "avg_speed", "flow_in", "avg_dwelltime", "flow_out", "flow_imbalance",
                  "flow_ratio", "count_t_1", "density_t_1", "flow_in_t_1", "count_trend",
                  "density_change_rate", "rolling_count_3h", "neighbor_density_avg", "neighbor_flow_in",
                  "event_scale", "time_to_event_start", "time_to_event_end", "hour_of_day", "is_weekend",
                  "pressure_score", "exit_blocked_flag", "exits_open_count", "zone_capacity", "zone_area_sqm",
                  "num_exits", "temperature_c"]
# Predictors of next hour's mean headcount: the hour's level, its lags,
# rolling mean and neighbour pressure, plus time of day and zone size.
FORECAST_FEATURES = ["count", "count_t_1", "count_trend", "rolling_count_3h", "density", "flow_in",
                     "flow_out", "neighbor_density_avg", "neighbor_flow_in", "hour_of_day",
                     "time_to_event_start", "time_to_event_end", "zone_capacity", "zone_area_sqm"]


def fold_of(scenario_id) -> F.Column:
    return F.pmod(F.xxhash64(scenario_id), F.lit(FOLDS)).cast("int")


def out_of_fold(data: DataFrame, pipeline: Pipeline) -> DataFrame:
    """Score each fold with the pipeline fitted on the other folds.

    ``data`` must be materialised: it is read once per fold.  Folds without
    training rows (a tiny input) are scored by no model and left out.
    """
    scored = []
    for k in range(FOLDS):
        train = data.where(F.col("fold") != k)
        test = data.where(F.col("fold") == k)
        if train.isEmpty() or test.isEmpty():
            continue
        scored.append(pipeline.fit(train).transform(test))
    return reduce(lambda a, b: a.unionByName(b), scored)


def _features(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}") for c in cols])


def congestion_classifier(features: DataFrame, trees: int = 40) -> DataFrame:
    """Random-forest congestion labels for every labelled zone-hour, each
    predicted by a model trained on the other scenario folds.

    Returns one row per labelled zone-hour: its keys and true label, the
    predicted label and the three class probabilities.
    """
    data = materialize(_features(features.where(F.col("label").isNotNull()), LABEL_FEATURES)
                       .withColumn("fold", fold_of(F.col("scenario_id")))
                       .withColumn("y", F.col("label").cast("double")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"f_{c}" for c in LABEL_FEATURES], outputCol="x"),
        RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=trees, maxDepth=8, seed=SEED),
    ])
    scored = out_of_fold(data, pipeline)
    p = vector_to_array("probability")
    return scored.select(
        "scenario_id", "zone_name", "hour_of_day", "label",
        F.col("prediction").cast("int").alias("predicted"),
        *[F.coalesce(F.get(p, i), F.lit(0.0)).alias(f"p_{name}")
          for i, name in enumerate(("normal", "congested", "surge"))])


def next_hour_targets(features: DataFrame) -> DataFrame:
    """Feature rows with ``next_count``, the zone's mean headcount in the
    following hour (rows of the last hour of the day have none)."""
    w = Window.partitionBy("scenario_id", "zone_name").orderBy("hour_of_day")
    return features.withColumn("next_count", F.lead("count").over(w)) \
        .where(F.col("next_count").isNotNull())


def next_hour_count_forecast(features: DataFrame, iterations: int = 40) -> DataFrame:
    """Gradient-boosted forecast of next hour's mean headcount for every zone
    and hour that has a next hour, each from a model trained on the other
    scenario folds."""
    data = materialize(_features(next_hour_targets(features), FORECAST_FEATURES)
                       .withColumn("fold", fold_of(F.col("scenario_id"))))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"f_{c}" for c in FORECAST_FEATURES], outputCol="x"),
        GBTRegressor(featuresCol="x", labelCol="next_count", maxIter=iterations, maxDepth=5, seed=SEED),
    ])
    scored = out_of_fold(data, pipeline)
    return scored.select("scenario_id", "zone_name", "hour_of_day", "count",
                         F.col("next_count").alias("actual_next"),
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"))
