"""Test the quality rules against reference counts, and check the false rejection guarantee of their cutoffs."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, expr, rand

from shelfwatch.llm.corpus import read_corpus
from shelfwatch.llm.quality_rules import apply_quality_rules
from shelfwatch.llm.queries import quality_verdicts
from shelfwatch.llm.risk_control import binomial_tail, calibrate_cutoffs
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    labels,
    edge_case_rows,
    reference_words,
    prose,
    with_clashing_columns,
)
from tests.llm.plain import reference_counts

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_reference_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_rows = [
        (100 + n, "".join(rng.choices(["a ", "b ", "a\n", "#\r\n", "\n"], k=n)))
        for n in range(80)
    ]
    records = edge_case_rows() + repetitive_rows
    verdicts_df = apply_quality_rules(
        with_clashing_columns(documents(spark, records)),
        labels(spark, [(1, 1, 0), (1, 0, 0), (None, 1, 0)]),
    )
    assert_same_rows(
        rows(verdicts_df, *BASE_COLUMNS),
        [reference_counts(*row[:2]) for row in records],
    )
    assert verdicts_df.filter("kept = base_failed OR tolerance IS NOT NULL").isEmpty()


def test_query_matches_reference_counts_and_rejects_low_quality_missed_by_base_rules(
    spark, medium_dir
):
    verdicts_df = quality_verdicts(spark, medium_dir)
    texts = rows(read_corpus(spark, medium_dir), "doc_id", "text")
    assert_same_rows(
        rows(verdicts_df, *BASE_COLUMNS), [reference_counts(*row) for row in texts]
    )
    calibrated_df = verdicts_df.filter("NOT base_failed AND tolerance IS NOT NULL")
    labelled_df = calibrated_df.join(read_corpus(spark, medium_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_cutoffs_are_calibrated_per_stratum(spark):
    def make_text_with_symbols(seed, symbol_pct):
        return " ".join(
            word + "*" * (i % 100 < symbol_pct)
            for i, word in enumerate(reference_words(prose(seed, 100)))
        )

    good = [
        (n, make_text_with_symbols(n, 30 * (n % 2)), ["prose", None][n % 2], "s")
        for n in range(400)
    ]
    bad = [
        (
            400 + n,
            make_text_with_symbols(n, 30 + 70 * (n % 2)),
            ["prose", None][n % 2],
            "s",
        )
        for n in range(20)
    ]
    unlabelled = [
        (500, make_text_with_symbols(1, 30), "prose", "s"),
        (501, make_text_with_symbols(2, 30), None, "s"),
        (502, make_text_with_symbols(3, 100), None, "s"),
    ]
    unseen_stratum = [(503, make_text_with_symbols(4, 100), "unlabelled", "s")]
    labels_df = labels(spark, [(row[0], int(row[0] < 400), 0) for row in good + bad])
    verdicts_df = apply_quality_rules(
        documents(spark, good + bad + unlabelled + unseen_stratum), labels_df
    )
    assert rows(verdicts_df.filter("doc_id >= 500 AND kept"), "doc_id") == [
        (501,),
        (503,),
    ]


def test_binomial_tails_are_exact(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 59),
        (1, 20),
        (1, 21),
        (3, 200),
        (40, 1000),
        (150, 3000),
        (230, 5000),
    ]
    df = spark.createDataFrame([*cases, (11, 200)], "k long, n long")
    actual = {
        (k, n): p
        for k, n, p in df.select("*", binomial_tail(col("k"), col("n"), 0.05)).collect()
    }
    for k, n in cases:
        exact = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual[k, n] == pytest.approx(float(exact), rel=1e-9)
    assert actual[11, 200] == 1


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    """Good scores are uniform, so cutoff c has a false rejection rate of 1 - c. The many bad rows push c to its lowest valid value."""
    is_good = col("id") % 3 == 0
    holdout_df = spark.range(0, 240_000, 1, 4).select(
        expr("id DIV 6000").alias("stratum"),
        rand(7).alias("score"),
        is_good.alias("is_good"),
    )
    cutoffs = calibrate_cutoffs(
        holdout_df, [step / 200 for step in range(170, 201)], 0.1, 0.95
    ).collect()
    assert len(cutoffs) == 40
    assert all(
        0.9 <= row.cutoff <= 0.95 and row.p_value <= 0.05 / 40 for row in cutoffs
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, []), labels(spark, [])).collect() == []
