"""Least squares estimation of each company's base, per-mile and per-minute rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    lit,
    sqrt,
    var_pop,
    when,
)

from farelake.functions.columns import explode_rows

TARGETS = ("base_passenger_fare", "driver_pay")
# Below this fraction of unexplained variance, minutes and miles are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_rates(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit an ordinary least squares regression on miles and minutes, with an intercept, per company, year and target.

    A single aggregation computes the means and covariances of all groups and solves each group's 2x2 normal
    equations. The rates are null for a group with too few trips or without a unique solution.
    """
    group_keys = ("hvfhs_license_num", "year", "target")
    targets = explode_rows(
        *(
            {"target": lit(target), "paid": col(target).cast("double")}
            for target in TARGETS
        )
    )
    observations = (
        trips.filter("trip_time_seconds > 0")
        .select("*", targets)
        .withColumn("miles", when(isnotnull("paid"), col("trip_miles").cast("double")))
        .withColumn(
            "minutes",
            when(isnotnull("paid"), col("trip_duration_minutes").cast("double")),
        )
    )

    var_miles = var_pop("miles")
    var_minutes = var_pop("minutes")
    cov_miles_minutes = covar_pop("miles", "minutes")
    cov_miles_paid = covar_pop("miles", "paid")
    cov_minutes_paid = covar_pop("minutes", "paid")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_solvable = (
        (count("paid") >= min_trips)
        & (F.min("miles") < F.max("miles"))
        & (F.min("minutes") < F.max("minutes"))
        & (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes)
    )
    per_mile = when(
        is_solvable,
        (cov_miles_paid * var_minutes - cov_minutes_paid * cov_miles_minutes)
        / determinant,
    )
    per_minute = when(
        is_solvable,
        (cov_minutes_paid * var_miles - cov_miles_paid * cov_miles_minutes)
        / determinant,
    )
    return observations.groupBy(*group_keys).agg(
        count("paid").alias("trips"),
        (avg("paid") - per_mile * avg("miles") - per_minute * avg("minutes")).alias(
            "base_rate"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(
            F.abs(
                var_pop("paid")
                - per_mile * cov_miles_paid
                - per_minute * cov_minutes_paid
            )
        ).alias("rmse"),
    )
