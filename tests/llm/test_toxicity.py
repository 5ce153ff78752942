"""Tests for the classifier chain on held-out texts. The abusive words in the generated corpora are synthetic."""

import numpy as np
import pytest

from shelfwatch.llm.corpus import is_held_out, read_corpus
from shelfwatch.llm.sparse_logistic import TermSets, fit_logistic
from shelfwatch.llm.toxicity import fit_chain, predict_out_of_fold, sample_training_data
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    labels,
    edge_case_rows,
    get_executed_plan,
    prose,
    with_clashing_columns,
)

CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    label_rows = [
        (n, int(n % 5 == 0), int(n % 7 == 0), int(n % 5 == 0 or n % 7 == 0))
        for n in range(400)
    ]
    docs = documents(
        spark,
        [
            (n, prose(n) + " Blorf!" * insult + " grunx" * threat)
            for n, insult, threat, _ in label_rows
        ],
    )
    labels_df = spark.createDataFrame(
        label_rows, "doc_id long, insult int, threat int, toxic int"
    )
    return fit_chain(sample_training_data(docs, labels_df, CATEGORIES), CATEGORIES)


def test_chain_detects_each_category_and_feeds_final_classifier(spark, chain):
    doc_rows = [
        (0, prose(900)),
        (1, f"blorf {prose(901)}"),
        (2, f"{prose(902)} GRUNX"),
        (3, f"{prose(903, 3000)} blorf"),
    ]
    predictions = [
        [score > 0.5 for score in row[1:]]
        for row in rows(chain.score(documents(spark, doc_rows)))
    ]
    assert predictions == [
        [False, False, False],
        [True, False, True],
        [False, True, True],
        [True, False, True],
    ]
    assert (chain.links[-1].number_weights[-2:] > 1).all()


def test_detects_unseen_form_of_abusive_word_by_stem(spark):
    label_rows = [(n, 1, int(n % 5 == 0)) for n in range(200)]
    docs = documents(
        spark, [(n, prose(n) + f" blorf{n}" * toxic) for n, _, toxic in label_rows]
    )
    model = fit_chain(
        sample_training_data(docs, labels(spark, label_rows), ["toxic"]), ["toxic"]
    )
    scores = model.score(
        documents(spark, [(0, f"{prose(900)} blot"), (1, f"{prose(900)} Blorfing")])
    )
    assert [score > 0.5 for _, score in rows(scores)] == [False, True]


def test_edge_case_rows_are_scored_as_non_toxic(spark, chain):
    scores = chain.score(with_clashing_columns(documents(spark, edge_case_rows())))
    assert_same_rows(rows(scores, "doc_id"), [row[:1] for row in edge_case_rows()])
    assert all(0 <= score < 0.5 for row in rows(scores, *CATEGORIES) for score in row)
    assert "hashpartitioning" not in get_executed_plan(scores)


def test_out_of_fold_predictions_do_not_leak_labels():
    """Term 1 occurs only in the positives of fold 0, so it cannot be learned from the other folds."""
    fold_ids = np.arange(200) % 4
    targets = np.arange(200) < 60
    terms = TermSets(np.arange(200), (targets & (fold_ids == 0)).astype(int))
    numeric_features = np.ones((200, 1))
    in_sample = fit_logistic(
        terms, numeric_features, targets, np.ones(200, bool)
    ).probabilities(terms, numeric_features)
    assert in_sample[0] > 0.9 and predict_out_of_fold(
        terms, numeric_features, targets, fold_ids
    )[0] == pytest.approx(0.3, abs=0.01)


def test_false_positive_rate_and_recall_on_held_out_sample_corpus(spark, large_dir):
    docs = read_corpus(spark, large_dir)
    labels_df = read_corpus(spark, large_dir, "labels")
    scores = fit_chain(
        sample_training_data(docs, labels_df.filter(~is_held_out()), ["toxic"]),
        ["toxic"],
    ).score(docs)
    labeled_scores = rows(
        scores.toDF("doc_id", "score").join(labels_df.filter(is_held_out()), "doc_id"),
        "toxic",
        "score",
    )
    positive_rates = [
        np.mean([score >= 0.5 for toxic, score in labeled_scores if toxic == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.85


def test_training_sample_respects_max_rows_and_ignores_invalid_labels(spark):
    label_rows = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 0),
        (3, 1, 0),
        (3, 1, 1),
        (4, 1, None),
        (None, 1, 1),
        (99, 1, 1),
    ]
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    assert rows(
        sample_training_data(docs, labels(spark, label_rows), ["toxic"]),
        "doc_id",
        "toxic",
    ) == [(1, 1), (2, 0)]
    assert (
        sample_training_data(
            docs, labels(spark, label_rows), ["toxic"], max_rows=1
        ).count()
        == 1
    )


def test_empty_tables(spark):
    untrained = fit_chain(
        sample_training_data(documents(spark, []), labels(spark, []), ["toxic"]),
        ["toxic"],
    )
    assert untrained.score(documents(spark, [])).collect() == []
    assert rows(untrained.score(documents(spark, [(1, "text")]))) == [(1, 0.5)]
