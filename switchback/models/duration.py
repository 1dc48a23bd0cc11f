"""Regression model that predicts activity duration from type, distance and elevation gain.

The model is log-linear: each type has a baseline pace, scaled by distance and steepness factors.
Predictions are therefore always positive.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.labels import KNOWN_TYPES

# Just enough regularisation to make the type coefficients identifiable. Unseen types get roughly the average pace.
_RIDGE_PENALTY = 1e-3


def fit_duration_model(activities: DataFrame) -> LinearRegressionModel:
    """Fit the model in a single pass over summary rows with a positive duration."""
    training_data = _with_features(activities.filter("duration_h > 0")).selectExpr(
        "features", "ln(duration_h) AS label"
    )
    return LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training_data)


def estimate_durations(
    activities: DataFrame, model: LinearRegressionModel
) -> DataFrame:
    """Add `predicted_h`. Requires the `activity_type`, `total_distance_km` and `total_dplus_m` columns."""
    predictions = model.transform(_with_features(activities))
    return predictions.selectExpr(
        *activities.columns,
        "exp(round(greatest(least(prediction, 20), -20), 9)) AS predicted_h",
    )


def _with_features(activities: DataFrame) -> DataFrame:
    distance_sql = "greatest(total_distance_km, 0.1D)"
    feature_exprs = (
        f"ln({distance_sql})",
        f"log1p(greatest(total_dplus_m, 0) / {distance_sql} / 100)",
        *(
            f"DOUBLE(activity_type <=> '{activity_type}')"
            for activity_type in KNOWN_TYPES
        ),
    )
    return activities.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )
