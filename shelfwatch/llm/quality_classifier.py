"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over `text_statistics`. Good text has low variance and bad text has
high variance, so outliers in any direction score low. Training needs only the sums of the features and
of their pairwise products, so it uses all labelled rows in a single aggregation.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit

from shelfwatch.llm.batches import logistic
from shelfwatch.llm.corpus import get_consistent_labels, text_or_empty, texts
from shelfwatch.llm.text_statistics import STATISTICS, text_statistics
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import limit_arrow_batch_size, materialize_to_parquet

_MIN_VARIANCE = 1e-4


class ClassDensity(NamedTuple):
    """A class Gaussian: its mean, the inverse Cholesky factor of its covariance, and log(prior / normaliser)."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density) up to a constant: `log_scale` minus half the squared Mahalanobis distance."""
        return (
            self.log_scale
            - np.square((points - self.mean) @ self.inverse_factor.T).sum(axis=1) / 2
        )


class Discriminant(NamedTuple):
    """A binary classifier defined by the class densities for label 0 (`bad`) and label 1 (`good`)."""

    bad: ClassDensity
    good: ClassDensity

    def probability(self, features: Column) -> Column:
        """Return the posterior probability of label 1."""

        def compute_posterior(feature_vectors: pa.Array) -> pa.Array:
            points = (
                feature_vectors.flatten().to_numpy().reshape(-1, len(self.good.mean))
            )
            return pa.array(
                logistic(self.good.log_density(points) - self.bad.log_density(points))
            )

        return arrow_udf(compute_posterior, "double")(features)


def fit_discriminant(
    train_df: DataFrame, n_features: int, pooling: float = 0.05, shrinkage: float = 0.05
) -> Discriminant:
    """Fit both class densities on `train_df`, which has a 0/1 `label` and a `features` array of length `n_features`.

    Each covariance is shrunk towards the pooled covariance by `pooling`, then towards the diagonal of overall
    variances by `shrinkage`. If a class has no examples, every score is the smoothed prior of label 1.
    """
    terms = [lit(1.0), *(col("features")[i] for i in range(n_features))]
    product_sums = array(
        *(F.sum(a * b) for a, b in combinations_with_replacement(terms, 2))
    )
    moments = np.zeros((2, n_features + 1, n_features + 1))
    upper_indices = np.triu_indices(n_features + 1)
    for label, values in train_df.groupBy("label").agg(product_sums).collect():
        moments[label][upper_indices] = moments[label].T[upper_indices] = values

    priors = (moments[:, 0, 0] + 1) / (moments[:, 0, 0].sum() + 2)
    if not moments[:, 0, 0].all():
        moments[:] = moments.sum(axis=0)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=priors)
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])

    def build_density(label: int) -> ClassDensity:
        blended_cov = (1 - pooling) * covariances[label] + pooling * pooled_cov
        factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov
            + np.diag(shrinkage * variances + _MIN_VARIANCE)
        )
        return ClassDensity(
            means[label],
            np.linalg.inv(factor),
            np.log(priors[label]) - np.log(np.diag(factor)).sum(),
        )

    return Discriminant(build_density(0), build_density(1))


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> DataFrame:
    """Train on `labels.quality` and return `doc_id` and `score` (the probability of label 1) for every row.

    Scores depend only on the text, and null text is treated as empty. Null and conflicting labels are ignored;
    with no usable labels, all scores are 0.5. Duplicate rows are preserved. Other columns are ignored.
    """
    features = text_statistics(text_or_empty()).alias("features")
    features_df = materialize_to_parquet(
        limit_arrow_batch_size(texts(docs)).select("doc_id", features)
    )
    valid_labels = get_consistent_labels(labels, "quality").withColumnRenamed(
        "quality", "label"
    )
    model = fit_discriminant(
        features_df.join(prepare_for_skew_join(valid_labels), "doc_id"),
        len(STATISTICS),
        pooling,
        shrinkage,
    )
    return features_df.select(
        "doc_id", model.probability(col("features")).alias("score")
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )
