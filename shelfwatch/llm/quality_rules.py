"""Heuristic quality rules with cutoffs calibrated on labels, using only built-in Spark functions.

Two base rules are fixed: a text needs at least ten words, and at most 20% of them may fall in repeated
five-word windows. The other rules compare a ratio with a conventional limit. A document's `severity` is the
maximum of ratio / limit over those rules, and `risk_control` selects a severity threshold for each stratum.
The false rejection guarantee therefore covers these rules jointly, among texts that pass the base rules.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfwatch.llm.corpus import get_consistent_labels, text_or_empty, texts
from shelfwatch.llm.expressions import WORD_PATTERN, let, shingles, words
from shelfwatch.llm.risk_control import calibrate_cutoffs
from shelfwatch.runtime import materialize_to_parquet

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Candidate multipliers for the rule limits: a geometric grid from 0.5 to 16, with four steps per doubling.
TOLERANCES = tuple(2 ** (step / 4) for step in range(-4, 17))


class Rule(NamedTuple):
    """A ratio of two `compute_quality_metrics` columns, and its conventional upper limit for acceptable text."""

    name: str
    part: str
    whole: str
    limit: float


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.2),
    Rule("exclamations", "n_exclamations", "n_words", 0.2),
    Rule("long_words", "word_chars", "n_words", 10.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.3),
)


def compute_quality_metrics(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Compute the rule metrics over each full text. The `carry` columns pass through in the `row` struct."""
    text, lines = col("text"), col("lines")
    tokenized_df = texts(docs, *carry).select(
        struct(*carry).alias("row"),
        text_or_empty().alias("text"),
        words(text_or_empty()).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(
            shingles(col("words"), REPEAT_WINDOW), _count_repeated_words
        ),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
    }
    return tokenized_df.select(
        "row", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Evaluate the rules on every row of `docs`, calibrating cutoffs on all documents labelled in `labels.quality`.

    Returns the `carry` columns, the `compute_quality_metrics` counts, `base_failed`, `severity`, `worst_rule`,
    `tolerance` and `kept`. A rule's cutoff is its limit times the stratum's `tolerance`.

    Null text has no words, so it fails the base rules. Null is treated as its own stratum. If a stratum has
    too few labels for the guarantee, `tolerance` is null and only the base rules apply. Null and conflicting
    labels are ignored. Duplicate rows are each evaluated, but each id counts once in calibration.
    Other columns are ignored, and an output column replaces a `carry` column of the same name.
    """
    metrics_df = materialize_to_parquet(
        compute_quality_metrics(
            docs, list(dict.fromkeys([*carry, "doc_id", stratum_col]))
        )
    )
    n_words = col("n_words")
    worst_rule = array_max(array(*map(_rule_severity, rules)))
    scored_df = metrics_df.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
            "severity": worst_rule["severity"],
            "worst_rule": worst_rule["rule"],
        }
    )
    holdout_df = (
        scored_df.filter("NOT base_failed")
        .groupBy(
            col("row.doc_id").alias("doc_id"), col("row")[stratum_col].alias("stratum")
        )
        .agg(F.max("severity").alias("score"))
        .join(get_consistent_labels(labels, "quality"), "doc_id")
        .select("stratum", "score", (col("quality") == 1).alias("is_good"))
    )
    cutoffs = calibrate_cutoffs(holdout_df, TOLERANCES, max_false_rejection, confidence)
    tolerances = materialize_to_parquet(
        cutoffs.select("stratum", col("cutoff").alias("tolerance"))
    )

    is_within_tolerance = isnull("tolerance") | (col("severity") <= col("tolerance"))
    result_df = scored_df.join(
        tolerances, col("row")[stratum_col].eqNullSafe(col("stratum")), "left"
    )
    result_df = result_df.withColumn("kept", ~col("base_failed") & is_within_tolerance)
    result_cols = result_df.drop("row", "stratum").columns
    return result_df.select(
        *(
            col("row")[name].alias(name)
            for name in carry
            if name.lower() not in result_cols
        ),
        *result_cols
    )


def _rule_severity(rule: Rule) -> Column:
    ratio = col(rule.part) / greatest(col(rule.whole), lit(1))
    return struct((ratio / rule.limit).alias("severity"), lit(rule.name).alias("rule"))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        let(let(sort_array(entries), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
