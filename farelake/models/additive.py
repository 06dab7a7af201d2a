"""An additive model with one learned effect per categorical factor, fitted and applied with joins and aggregations.

The training data is scanned once and aggregated into one cell per combination of factor values. Each factor is then
fitted with one Newton step on the residuals of the previous factors. Effects with few observations are shrunk toward
zero and unseen values have an effect of zero, so every row gets a prediction.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, sqrt

from farelake.functions.columns import or_zero
from farelake.operators.joins import materialize_for_join
from farelake.session import checkpoint

Factor = tuple[str, ...]


@dataclass(frozen=True)
class LinkFunction:
    """The mapping between the score (the sum of the effects) and the target."""

    to_score: Callable[[float], float]
    to_prediction: Callable[[Column], Column]
    slope_at_prediction: Callable[[Column], Column]


LINEAR = LinkFunction(
    to_score=lambda mean: mean,
    to_prediction=lambda score: score,
    slope_at_prediction=lambda _: lit(1),
)
LOGISTIC = LinkFunction(
    to_score=lambda probability: math.log(
        (probability + 0.001) / (1.001 - probability)
    ),
    to_prediction=lambda score: 1 / (1 + exp(-score)),
    slope_at_prediction=lambda probability: probability * (1 - probability),
)


@dataclass(frozen=True)
class AdditiveModel:
    """A baseline score and one lookup table per factor with the ``effect`` of each value."""

    link: LinkFunction
    baseline: float
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``df``, which must contain the factor columns."""
        scored, score = df, lit(self.baseline)
        for index, (factor, effects) in enumerate(self.effects):
            scored = scored.join(
                effects.withColumnRenamed("effect", f"_effect_{index}"),
                list(factor),
                "left",
            )
            score += or_zero(f"_effect_{index}")
        return scored.select(
            *df.columns, self.link.to_prediction(score).alias("prediction")
        )


def fit(
    df: DataFrame,
    target: Column,
    factors: Sequence[Factor],
    link: LinkFunction,
    shrinkage: float,
) -> AdditiveModel:
    """Fit an additive model of the target. The factors should be non-null and ordered with the most predictive first.

    Each cell is weighted by the square root of its row count, so a heavily duplicated trip cannot dominate the fit.
    """
    columns = dict.fromkeys(column for factor in factors for column in factor)
    cells = checkpoint(
        df.groupBy(*columns).agg(
            sqrt(count("*")).alias("weight"), avg(target).alias("mean")
        )
    )
    weight = col("weight")
    mean = col("mean")
    prediction = col("prediction")
    overall_mean = cells.agg(F.sum(weight * mean) / F.sum(weight)).first()[0]
    model = AdditiveModel(
        link, baseline=0.0 if overall_mean is None else link.to_score(overall_mean)
    )

    newton_step = F.sum(weight * (mean - prediction)) / (
        F.sum(weight * link.slope_at_prediction(prediction)) + shrinkage
    )
    for factor in factors:
        effects = materialize_for_join(
            model.predict(cells).groupBy(*factor).agg(newton_step.alias("effect"))
        )
        model = AdditiveModel(link, model.baseline, (*model.effects, (factor, effects)))
    return model
