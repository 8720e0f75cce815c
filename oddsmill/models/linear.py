"""Generalised linear models that learn a correction to a baseline, supplied as an offset column."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.session import materialize

_REG_PARAM = 0.01
_DECIMALS = 6


@dataclasses.dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column, with ``baseline`` as the offset."""

    intercept: float = 0.0
    weights: dict[str, float] = dataclasses.field(default_factory=dict)

    def score(self) -> Column:
        """Return the linear predictor as a column expression, so executors need no model object."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.col("baseline") + self.intercept)

    def probability(self) -> Column:
        """Return the predicted probability for a binomial model."""
        return 1 / (1 + F.exp(-self.score()))


def fit(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    family: str,
    weight: Column | None = None,
) -> LinearModel:
    """Fit a ``binomial`` or ``gaussian`` model, using the ``baseline`` column as the offset.

    L2 regularisation shrinks the model towards the baseline; with no examples, it predicts the
    baseline. Coefficients are rounded to six decimals so that predictions are reproducible
    regardless of task completion order.
    """
    train_df = materialize(
        examples.select(
            array_to_vector(F.array(*features)).alias("features"),
            label.cast("double").alias("label"),
            (F.lit(1.0) if weight is None else weight).alias("weight"),
            "baseline",
        )
    )
    if train_df.isEmpty():
        return LinearModel()
    model = GeneralizedLinearRegression(
        family=family,
        offsetCol="baseline",
        weightCol="weight",
        regParam=_REG_PARAM,
        tol=1e-3,
    ).fit(train_df)
    coefficients = model.coefficients.toArray().round(_DECIMALS).tolist()
    return LinearModel(
        round(model.intercept, _DECIMALS),
        dict(zip(features, coefficients, strict=True)),
    )
