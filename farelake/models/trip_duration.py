"""Predict trip duration from route, distance and pickup time."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    floor,
    hour,
    ln,
    percentile_approx,
    when,
)

from farelake.functions.calendar import is_weekend
from farelake.models import additive
from farelake.sources.schemas import ROUTE

log = logging.getLogger(__name__)

INPUTS = ("pickup_datetime", *ROUTE, "trip_miles")

_FACTORS = (
    ("has_distance", "distance_band"),
    ("on_weekend", "hour"),
    ("has_distance", "PULocationID"),
    ("has_distance", *ROUTE),
)


def fit(trips: DataFrame) -> additive.AdditiveModel:
    """Fit a model of log seconds per mile. The log transform makes effects multiplicative and dampens outliers."""
    log_pace = ln(col("trip_time_seconds") / col("miles"))
    return additive.fit(
        _with_features(trips), log_pace, _FACTORS, additive.LINEAR, shrinkage=5
    )


def predict(model: additive.AdditiveModel, trips: DataFrame) -> DataFrame:
    """Add a ``predicted_seconds`` column computed only from ``INPUTS``."""
    seconds = col("miles") * exp("prediction")
    return model.predict(_with_features(trips)).select(
        *trips.columns, seconds.alias("predicted_seconds")
    )


def backtest(trips: DataFrame, split_date: date) -> tuple[DataFrame, Row]:
    """Train on trips before ``split_date`` and predict the rest, using only trips with a positive duration.

    Returns the predictions and the mean absolute errors of the model and of a median baseline. The baseline is the
    approximate median of the training set, with a relative rank error of at most 1/10,000.
    """
    labeled_trips = trips.filter("trip_time_seconds > 0").select(
        *INPUTS, "trip_time_seconds"
    )
    is_train = col("pickup_datetime") < split_date
    actual = col("trip_time_seconds")
    train_df = labeled_trips.filter(is_train)
    predictions = predict(fit(train_df), labeled_trips.filter(~is_train))

    median = (
        train_df.agg(percentile_approx(actual, 0.5, accuracy=10_000)).first()[0] or 0
    )
    errors = predictions.agg(
        avg(F.abs(actual - col("predicted_seconds"))).alias("model_error"),
        avg(F.abs(actual - median)).alias("median_error"),
    ).first()
    log.info(
        "Mean absolute error in seconds: %s for the model, %s for the median.", *errors
    )
    return predictions, errors


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the model's feature columns. Missing distances are imputed as one mile and form a separate group."""
    has_distance = col("trip_miles") > 0
    miles = when(has_distance, col("trip_miles").cast("double")).otherwise(1.0)
    return trips.withColumns(
        {
            "has_distance": has_distance,
            "miles": miles,
            "distance_band": floor(4 * ln(miles)).cast("int"),
            "on_weekend": is_weekend("pickup_datetime"),
            "hour": hour("pickup_datetime"),
        }
    )
