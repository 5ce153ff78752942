"""Train a classifier on labelled pairs to predict whether two author names refer to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    upper,
    when,
)

from shelfwatch.functions.text import folded
from shelfwatch.models.fitting import fit_logistic, is_recent
from shelfwatch.runtime import checkpoint_to_storage, repartition_if_small

RECENT_DAYS = 14


def predict_match_probabilities(pairs: DataFrame) -> DataFrame:
    """Score the pairs queued in the last 14 days, training only on the labels of older pairs.

    Names are normalized and sorted first, so scores do not depend on their case or order.
    """
    name_a = _normalize_author_name("autor_a")
    name_b = _normalize_author_name("autor_b")
    normalized_pairs = repartition_if_small(pairs).select(
        "pair_id",
        "same_person",
        is_recent(col("queued_on"), pairs, "queued_on", RECENT_DAYS).alias("is_recent"),
        sort_array(array(name_a, name_b)).alias("names"),
    )
    features = _build_features(col("names")[0], col("names")[1])
    features_df = checkpoint_to_storage(
        normalized_pairs.withColumns(features).drop("names")
    )
    train_df = features_df.filter("NOT is_recent AND same_person IN (0, 1)")
    probability = fit_logistic(
        train_df, [col(name) for name in features], col("same_person")
    )
    return features_df.filter("is_recent").select(
        "pair_id", "same_person", probability.alias("match_probability")
    )


def _normalize_author_name(name_col: str) -> Column:
    """Normalize a name and reorder 'Surname, Given' to 'Given Surname'. Uppercasing equates 'ß' and 'SS'."""
    return folded(
        regexp_replace(upper(lower(name_col)), r"\A([^,]*),([^,]*)\z", "$2 $1")
    )


def _build_features(a: Column, b: Column) -> dict[str, Column]:
    def edit_similarity(x: Column, y: Column) -> Column:
        return 1 - levenshtein(x, y) / greatest(length(x), length(y), lit(1))

    def extract_pair(pattern: str) -> tuple[Column, Column]:
        return regexp_extract(a, pattern, 1), regexp_extract(b, pattern, 1)

    given_names = extract_pair(r"\A([^ ]*)")
    first_surnames = extract_pair(r" ([^ ]*)")
    full_surnames = extract_pair(r" (.*)")
    words = [array_distinct(split(name, " ")) for name in (a, b)]
    shared_word_count = size(array_intersect(*words))
    word_counts = [size(w) for w in words]

    has_initial = least(*map(length, given_names)) == 1
    same_initial = a.substr(1, 1) == b.substr(1, 1)
    given_names_match = when(has_initial, same_initial).otherwise(
        levenshtein(*given_names) <= 1
    )
    return {
        "is_equal": a == b,
        "is_one_typo_apart": levenshtein(a, b) <= 2,
        "name_likeness": edit_similarity(a, b),
        "given_likeness": edit_similarity(*given_names),
        "surname_likeness": edit_similarity(*first_surnames),
        "surnames_likeness": edit_similarity(*full_surnames),
        "word_overlap": shared_word_count / greatest(*word_counts),
        "holds_the_other": shared_word_count == least(*word_counts),
        "initial_agrees": has_initial & same_initial,
        "initial_disagrees": has_initial & ~same_initial,
        "both_parts_fit": given_names_match & (levenshtein(*first_surnames) <= 2),
    }
