"""Test source targets against a reference budget allocation, and check the properties of pivotal rounding."""

from collections import Counter

import numpy as np
import pytest

from shelfwatch.llm.corpus import read_corpus
from shelfwatch.llm.mixing import (
    apply_mix,
    cyclic_weights,
    named_weights,
    pivotal_round,
    plan_mix,
)
from shelfwatch.llm.queries import source_mix
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    reference_words,
    prose,
    with_clashing_columns,
)

WEIGHTS = cyclic_weights([3, 1, 2])


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, budget, targets = (
        {s: [3, 1, 2][i % 3] for i, s in enumerate(sources)},
        1.5 * sum(sizes.values()),
        {},
    )
    while capped_sources := [
        s for s in weights if budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(plan, records):
    doc_sizes = [
        (doc_id, source, len(reference_words(text)))
        for doc_id, text, _, source in records
    ]
    source_sizes = {
        source: sum(row[2] for row in doc_sizes if row[1] == source)
        for source in {row[1] for row in doc_sizes}
    }
    targets = reference_targets(source_sizes)
    actual = [
        (row.doc_id, row.source, row.size, row.source_size, row.target) for row in plan
    ]
    assert_same_rows(
        actual, [(*row, source_sizes[row[1]], targets[row[1]]) for row in doc_sizes]
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            0 <= row.copies <= 2
            and abs(row.copies - target / max(source_sizes[source], 1)) < 1
            for row in source_rows
        )


def skewed_rows():
    return [
        (n, prose(n, 5 + n % 40), "en", "hot" if n % 3 == 0 else f"s{n % 11}")
        for n in range(900)
    ]


def test_source_mix_meets_targets(spark, medium_dir):
    plan = source_mix(spark, medium_dir).collect()
    assert_meets_targets(plan, rows(read_corpus(spark, medium_dir).drop("n_chars")))
    assert all(row.taken == row.size * row.copies for row in plan)


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    records = skewed_rows()
    plan = plan_mix(documents(spark, records), WEIGHTS, 1.5, fan_in=8)
    assert_meets_targets(plan.collect(), records)
    assert rows(plan) == rows(
        plan_mix(documents(spark, records[::-1]).repartition(3), WEIGHTS, 1.5, fan_in=8)
    )


def test_mix_follows_plan_for_edge_cases_and_duplicate_rows(spark):
    records = edge_case_rows() + [(77, "the same row", "en", "c")] * 9000
    docs = with_clashing_columns(documents(spark, records))
    plan = plan_mix(docs, WEIGHTS, 1.5)
    assert_meets_targets(plan.collect(), records)
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.source, row.size)
        for row in plan.collect()
        for _ in range(row.copies)
    )
    assert (
        Counter(
            (n, s, len(reference_words(text)))
            for n, s, text in rows(mixed_df, "doc_id", "source", "text")
        )
        == expected
    )


def test_unlisted_sources_are_excluded_and_budget_may_exceed_all_caps(spark):
    plan = plan_mix(
        documents(spark, edge_case_rows()),
        named_weights({"a": 1, None: 2}),
        share=50,
        max_copies=3,
    )
    assert rows(plan.select("source", "copies").distinct()) == [
        ("", 0),
        ("a", 3),
        ("b", 0),
        ("é", 0),
        (None, 3),
    ]


def test_pivotal_rounding_preserves_means_and_weighted_total():
    rng = np.random.default_rng(0)
    fractions = np.array([0.1, 0.5, 0.9, 0.3, 0.0, 0.7, 0.4])
    sizes = np.array([5, 1, 30, 8, 4, 8, 0])
    draws = np.array([pivotal_round(fractions, sizes, rng) for _ in range(6000)])
    assert draws.mean(axis=0) == pytest.approx(fractions, abs=0.025)
    assert draws @ sizes == pytest.approx(fractions @ sizes)
    assert (draws % 1 > 0).sum(axis=1).max() == 1


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), WEIGHTS).collect() == []
