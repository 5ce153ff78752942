"""Predict toxicity categories with a classifier chain (Read et al., 2011).

Each category has a linear model over the terms of the full text, their stems, and the probabilities of all
preceding categories. During training, those probabilities are out-of-fold predictions, so later models learn
how reliable the earlier ones are on unseen texts rather than on their own training data.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    length,
    lit,
    pmod,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwatch.llm.batches import owners, iter_batch_slices, value_bounds
from shelfwatch.llm.corpus import get_consistent_labels, text_or_empty, texts
from shelfwatch.llm.expressions import distinct_terms, let
from shelfwatch.llm.sparse_logistic import (
    TERM_SLOTS,
    LinearModel,
    TermSets,
    fit_logistic,
)
from shelfwatch.runtime import limit_arrow_batch_size

STEM_LENGTH = 4

_TERMS_PER_BATCH = 2**20


class ClassifierChain(NamedTuple):
    """A fitted chain: `categories` in prediction order, with one model per category in `links`."""

    categories: Sequence[str]
    links: Sequence[LinearModel]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a probability column named after each category for every row, without a shuffle.

        Scores depend only on the text, and null text is scored as an empty string. Duplicate rows are
        preserved. Other columns are ignored.
        """

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_batch_slices(batch["terms"], _TERMS_PER_BATCH)
            ):
                (terms, dense_features), scores = _build_features(chunk["terms"]), {}
                for category, model in zip(self.categories, self.links):
                    scores[category] = model.probabilities(
                        terms, np.column_stack([dense_features, *scores.values()])
                    )
                yield pa.record_batch({"doc_id": chunk["doc_id"], **scores})

        hashed = limit_arrow_batch_size(texts(docs)).select("doc_id", _term_slots())
        output_fields = [
            hashed.schema["doc_id"],
            *(StructField(category, DoubleType()) for category in self.categories),
        ]
        return hashed.mapInArrow(predict, StructType(output_fields))


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int = 20_000,
) -> DataFrame:
    """Return `doc_id`, `text` and `label_cols` for at most `max_rows` documents, sampled by a hash of the id.

    Null and conflicting labels are ignored. Rows are deduplicated by id, keeping the text that sorts first.
    """
    matched_labels = get_consistent_labels(labels, *label_cols).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    # Pre-filter by hash so that the final top-N task receives not many more rows than it keeps.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = matched_labels.filter(
        sample_key * matched_labels.count() <= 2 * max_rows + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", *label_cols).agg(F.min("text").alias("text"))


def fit_chain(
    examples: DataFrame, categories: Sequence[str], num_folds: int = 5
) -> ClassifierChain:
    """Train on `sample_training_data` output with a 0/1 column per category. If it is empty, every score is 0.5."""
    if num_folds < 2:
        raise ValueError("Out-of-fold predictions take at least 2 folds.")
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = pmod(xxhash64(text_or_empty()), lit(num_folds)).alias("fold")
    labels = array(*(col(category) == 1 for category in categories)).alias("labels")
    sample = (
        examples.select("doc_id", fold, labels, _term_slots())
        .toArrow()
        .sort_by("doc_id")
    )
    terms, dense_features = _build_features(sample["terms"].combine_chunks())
    label_matrix = (
        sample["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(categories))
    )
    fold_ids, models = sample["fold"].to_numpy(), []
    for targets in label_matrix.T:
        models.append(
            fit_logistic(terms, dense_features, targets, np.ones(len(targets), bool))
        )
        if len(models) < len(categories):
            dense_features = np.column_stack(
                [
                    dense_features,
                    predict_out_of_fold(terms, dense_features, targets, fold_ids),
                ]
            )
    return ClassifierChain(tuple(categories), models)


def predict_out_of_fold(
    terms: TermSets,
    dense_features: np.ndarray,
    targets: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each row with a model whose terms and weights are learned only from the other folds."""
    predictions = np.zeros(len(targets))
    for fold in np.unique(fold_ids):
        is_held_out = fold_ids == fold
        model = fit_logistic(terms, dense_features, targets, ~is_held_out)
        predictions[is_held_out] = model.probabilities(terms, dense_features)[
            is_held_out
        ]
    return predictions


def _term_slots() -> Column:
    """Hash a text's terms and prefix stems to feature indices. Stems let rare forms of a word share a feature."""

    def feature_index(*parts: Column) -> Column:
        return pmod(F.hash(*parts), lit(TERM_SLOTS))

    def hash_terms(terms: Column) -> Column:
        stemmable_terms = F.filter(terms, lambda term: length(term) >= STEM_LENGTH)
        stem_indices = transform(
            stemmable_terms,
            lambda term: feature_index(substring(term, 1, STEM_LENGTH), lit("*")),
        )
        return array_distinct(
            concat(transform(terms, lambda term: feature_index(term)), stem_indices)
        )

    return let(distinct_terms(text_or_empty()), hash_terms).alias("terms")


def _build_features(term_indices: pa.Array) -> tuple[TermSets, np.ndarray]:
    """Return sparse terms and dense bias and length features, as long texts contain predictive terms by chance."""
    scaled_lengths = np.diff(value_bounds(term_indices)) / 1000
    terms = TermSets(
        owners(term_indices).astype(np.int32), term_indices.flatten().to_numpy()
    )
    return terms, np.column_stack(
        [np.ones(len(term_indices)), np.sqrt(scaled_lengths), scaled_lengths]
    )
