"""Test the discriminant classifier against the closed-form formula and held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelfwatch.llm.corpus import is_held_out, read_corpus
from shelfwatch.llm.quality_classifier import fit_discriminant, score_quality
from shelfwatch.llm.queries import quality_scores
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import documents, labels, edge_case_rows, with_clashing_columns


def test_scores_match_regularised_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(1, 3, (40, 3)),
        rng.normal(0, 1, (80, 3)) @ rng.normal(size=(3, 3)),
    ]
    points = np.vstack(classes)
    priors = np.array([41, 81]) / 122
    records = [(n, int(n >= 40), point.tolist()) for n, point in enumerate(points)]
    train_df = spark.createDataFrame(
        records, "n int, label int, features array<double>"
    )
    model = fit_discriminant(train_df, 3, pooling=0.3, shrinkage=0.2)

    covariances = [np.cov(class_points.T, bias=True) for class_points in classes]
    densities = []
    for class_points, covariance, prior in zip(classes, covariances, priors):
        blended_cov = 0.7 * covariance + 0.3 * (
            priors[0] * covariances[0] + priors[1] * covariances[1]
        )
        shrunk_cov = 0.8 * blended_cov + np.diag(0.2 * points.var(axis=0) + 1e-4)
        centred = points - class_points.mean(axis=0)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    actual = [
        score
        for _, score in rows(train_df.select("n", model.probability(col("features"))))
    ]
    assert actual == pytest.approx(densities[1] / sum(densities), abs=1e-9)


def test_held_out_recall_is_high_for_both_classes(spark, medium_dir):
    scores = (
        quality_scores(spark, medium_dir)
        .join(read_corpus(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scores
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_corpus(spark, small_dir, "labels").withColumn(
        "quality", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, small_dir).drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        dict(rows(quality_scores(spark, d), "doc_id", "score"))
        for d in (small_dir, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize(
    ("marks", "constant"),
    [
        ([], 0.5),
        ([(6, 1, 0), (7, 1, 0)], 0.75),
        ([(6, 1, 0), (2, 0, 0), (1, 1, 0), (1, 0, 0), (8, None, 0)], None),
    ],
)
def test_scores_edge_cases_with_any_label_set(spark, marks, constant):
    actual = rows(
        score_quality(
            with_clashing_columns(documents(spark, edge_case_rows())),
            labels(spark, marks),
        )
    )
    assert_same_rows([row[:1] for row in actual], [row[:1] for row in edge_case_rows()])
    assert all(0 <= score <= 1 for _, score in actual) and dict(actual)[
        2
    ] == pytest.approx(dict(actual)[3])
    assert constant is None or [score for _, score in actual] == pytest.approx(
        [constant] * len(actual)
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, []), labels(spark, [])).collect() == []
