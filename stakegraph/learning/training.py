"""Shared training utilities for the machine learning jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 7


@dataclass(frozen=True)
class TrainingResult:
    """A model's predictions and a single row of evaluation metrics computed on holdout data."""

    predictions: DataFrame
    quality: DataFrame


def feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        F.array(*(F.expr(f"double({feature})") for feature in features))
    ).alias("features")


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: str, rising: Sequence[str] = ()
) -> Column:
    """Fit a logistic regression of a boolean ``label`` on SQL ``features``, and return it as a column expression.

    Unless both classes are present, no model is fitted and every row gets the Laplace-smoothed positive rate.
    The probability is non-decreasing in the ``rising`` features: their coefficients are clipped to 0 if negative.
    """
    num_positives, num_examples = examples.selectExpr(
        f"count_if({label})", "count(*)"
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    train_df = examples.select(
        feature_vector(features), F.expr(f"double({label}) AS label")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(train_df)
    weights = dict(zip(features, model.coefficients, strict=True))
    weights |= {feature: max(weights[feature], 0) for feature in rising}
    terms = [f"{weight:e} * double({feature})" for feature, weight in weights.items()]
    return F.expr(f"1 / (1 + exp(-({model.intercept:e} + {' + '.join(terms)})))")
