"""Random forest classifier that predicts activity type from movement features."""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.labels import KNOWN_TYPES

# Derived from `movement_features`, excluding names, IDs and labels.
_FEATURE_EXPRESSIONS = (
    "coalesce(moving_kmh, travel_kmh, recorded_kmh)",
    "coalesce(travel_kmh, moving_kmh, recorded_kmh)",
    "coalesce(recorded_kmh, moving_kmh, travel_kmh)",
    "coalesce(uphill_kmh, moving_kmh)",
    "coalesce(downhill_kmh, moving_kmh)",
    "try_divide(uphill_kmh, downhill_kmh)",
    "mean_step_m",
    "mean_step_s",
    "total_distance_km",
    "try_divide(total_dplus_m, total_distance_km)",
    "mean_altitude_m",
    "lat_start",
    "lon_start",
)
# Lower than any valid value, so a tree can split off rows with a missing feature.
_MISSING_SENTINEL = -1e6
_ACTIVITIES_PER_TASK = 200_000
_KNOWN_TYPES_SQL = (
    "array(" + ", ".join(f"'{activity_type}'" for activity_type in KNOWN_TYPES) + ")"
)


def fit_type_classifier(
    labelled_features: DataFrame, seed: int = 0
) -> RandomForestClassificationModel:
    """Train the classifier on the `movement_features` of activities with a known `activity_type`."""
    # Random forest sampling depends on partitioning and row order, so derive both from the values for reproducibility.
    n_partitions = math.ceil(labelled_features.count() / _ACTIVITIES_PER_TASK)
    training_data = (
        _with_feature_array(labelled_features)
        .selectExpr(
            "inputs",
            f"DOUBLE(array_position({_KNOWN_TYPES_SQL}, activity_type) - 1) AS label",
        )
        .repartition(n_partitions, "inputs")
        .sortWithinPartitions("inputs", "label")
        .withColumn("features", array_to_vector(F.col("inputs")))
        .withMetadata(
            "label", {"ml_attr": {"type": "nominal", "vals": list(KNOWN_TYPES)}}
        )
    )
    return RandomForestClassifier(numTrees=40, maxDepth=8, maxBins=64, seed=seed).fit(
        training_data
    )


def predict_types(
    features: DataFrame, model: RandomForestClassificationModel
) -> DataFrame:
    """Add `predicted_type` and `confidence`, the probability of the predicted class."""
    predictions = model.transform(
        _with_feature_array(features).withColumn(
            "features", array_to_vector(F.col("inputs"))
        )
    )
    return predictions.withColumn(
        "votes", vector_to_array(F.col("probability"))
    ).selectExpr(
        *features.columns,
        f"{_KNOWN_TYPES_SQL}[INT(prediction)] AS predicted_type",
        "round(array_max(votes), 9) AS confidence",
    )


def _with_feature_array(features: DataFrame) -> DataFrame:
    # Round to remove floating-point noise caused by Spark's non-deterministic summation order.
    imputed_exprs = (
        f"coalesce(round(nanvl({expr}, NULL), 6), {_MISSING_SENTINEL})"
        for expr in _FEATURE_EXPRESSIONS
    )
    clamped_sql = ", ".join(
        f"greatest(least({expr}, {-_MISSING_SENTINEL}), {_MISSING_SENTINEL})"
        for expr in imputed_exprs
    )
    return features.selectExpr("*", f"array({clamped_sql}) AS inputs")
