"""Predict the match probability of a shared-ride request from features available at request time."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    to_date,
    try_divide,
)

from farelake.functions.calendar import is_weekend
from farelake.models import additive
from farelake.sources.schemas import ROUTE

log = logging.getLogger(__name__)

INPUTS = ("hvfhs_license_num", "request_datetime", *ROUTE, "trip_miles")

_FACTORS = (
    ("distance_band",),
    ("hvfhs_license_num", "quarters_ago"),
    ("on_weekend", "hour"),
    ("PULocationID",),
    ("DOLocationID",),
)


def fit(requests: DataFrame, as_of: date) -> additive.AdditiveModel:
    """Fit a logistic match model on the given requests, which should predate ``as_of``."""
    is_match = col("shared_match_flag").cast("int")
    return additive.fit(
        _with_features(requests, as_of),
        is_match,
        _FACTORS,
        additive.LOGISTIC,
        shrinkage=10,
    )


def predict(
    model: additive.AdditiveModel, requests: DataFrame, as_of: date
) -> DataFrame:
    """Add a ``match_probability`` column computed only from ``INPUTS``. Use the same ``as_of`` as in ``fit``."""
    scored = model.predict(_with_features(requests, as_of))
    return scored.select(
        *requests.columns, col("prediction").alias("match_probability")
    )


def compute_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC, or None unless both matched and unmatched requests are present.

    Probabilities are binned to four decimal places, so the global sort covers at most 10,001 rows.
    """
    is_match = col("shared_match_flag")
    matched = col("matched")
    unmatched = col("unmatched")
    bins = predictions.groupBy(
        floor(10_000 * col("match_probability")).alias("level")
    ).agg(
        count_if(is_match).cast("double").alias("matched"),
        count_if(~is_match).cast("double").alias("unmatched"),
    )
    ranked = bins.withColumn(
        "outscored", F.sum(unmatched).over(Window.orderBy("level")) - unmatched / 2
    )
    return ranked.agg(
        try_divide(F.sum(matched * col("outscored")), F.sum(matched) * F.sum(unmatched))
    ).first()[0]


def backtest(trips: DataFrame, split_date: date) -> tuple[DataFrame, float | None]:
    """Train on shared-ride requests picked up before ``split_date`` and return predictions and AUC for the rest."""
    requests = trips.filter("shared_request_flag")
    is_train = col("pickup_datetime") < split_date
    model = fit(requests.filter(is_train), split_date)
    predictions = predict(
        model,
        requests.filter(~is_train).select(*INPUTS, "shared_match_flag"),
        split_date,
    )
    auc = compute_auc(predictions)
    log.info("A matched request outscores an unmatched one with probability %s.", auc)
    return predictions, auc


def _with_features(requests: DataFrame, as_of: date) -> DataFrame:
    """Add the model's feature columns.

    Match rates drift, so each past quarter is a separate factor level. Requests after ``as_of`` use the latest one.
    """
    days_ago = greatest(datediff(lit(as_of), to_date("request_datetime")), lit(0))
    return requests.withColumns(
        {
            "distance_band": floor(3 * log1p("trip_miles")).cast("int"),
            "quarters_ago": floor(days_ago / 91).cast("int"),
            "on_weekend": is_weekend("request_datetime"),
            "hour": hour("request_datetime"),
        }
    )
