"""Fit linear models on the full training set and return them as column expressions.

Scoring then runs as plain arithmetic in the generated code of the calling query.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, date_sub, exp, lit

RIDGE_PENALTY = 1e-3


def is_recent(date: Column, df: DataFrame, date_col: str, days: int) -> Column:
    """Return whether `date` falls in or after the `days` calendar days ending on the latest `date_col` in `df`."""
    max_date = df.agg(F.max(date_col)).first()[0]
    return date > date_sub(lit(max_date).cast("date"), days)


def fit_linear(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the ridge regression prediction, or null without examples. One aggregation computes all moments."""
    terms = [lit(1), *features, label]
    terms_df = examples.select(
        *(term.cast("double").alias(f"x{index}") for index, term in enumerate(terms))
    )
    upper_indices = np.triu_indices(len(terms))
    moments = np.zeros((len(terms), len(terms)))
    sums = terms_df.selectExpr(
        *(f"sum(x{row} * x{column})" for row, column in zip(*upper_indices))
    ).first()
    if not sums[0]:
        return lit(None).cast("double")
    moments[upper_indices] = moments.T[upper_indices] = np.array(sums) / sums[0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    # The penalty scales with each feature's variance. A small floor keeps constant features at weight 0.
    penalty = RIDGE_PENALTY * np.diag(covariance) + 1e-9 * (1 + means**2)
    weights = np.linalg.solve(
        (covariance + np.diag(penalty))[:-1, :-1], covariance[:-1, -1]
    )
    return _margin(weights, means[-1] - weights @ means[:-1], features)


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the positive-class probability, falling back to the smoothed base rate if either class is missing."""
    train_df = _build_training_set(examples, features, label)
    total_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    model = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=30, tol=1e-4).fit(
        train_df
    )
    return 1 / (1 + exp(-_margin(model.coefficients, model.intercept, features)))


def _build_training_set(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _margin(
    weights: Sequence[float], intercept: float, features: Sequence[Column]
) -> Column:
    terms = (
        float(weight) * feature.cast("double")
        for weight, feature in zip(weights, features)
    )
    return sum(terms, lit(float(intercept)))
