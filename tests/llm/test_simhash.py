"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random

import pytest

from shelfwatch.llm.corpus import read_corpus
from shelfwatch.llm.queries import simhash_groups
from shelfwatch.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from shelfwatch.operators.components import find_component_roots
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    reference_words,
    prose,
    with_clashing_columns,
)
from tests.llm.plain import reference_components, reference_groups


def near_duplicate_chain():
    words = reference_words(prose(50, 1500))
    return [(1000 - n, " ".join(words[3 * n :])) for n in range(60)]


def test_query_matches_brute_force_reference(spark, medium_dir):
    expected = reference_groups(rows(read_corpus(spark, medium_dir), "doc_id", "text"))
    assert_same_rows(
        simhash_groups(spark, medium_dir).collect(),
        [(n, f"{f:016x}", c) for n, f, c in expected],
    )


def test_groups_edge_cases_and_transitive_near_duplicates(spark):
    records = edge_case_rows() + near_duplicate_chain()
    actual = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, records))
    ).collect()
    assert_same_rows(
        [(n, fingerprint % 2**64, group) for n, fingerprint, group in actual],
        reference_groups(records),
    )
    assert (
        len({row.fingerprint for row in actual})
        > len({row.component_id for row in actual}) + 3
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_edges_produce_reference_components(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, -1, -(2**63)]
    for _ in range(300):
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample([*range(12), 63], rng.randint(1, 6))
        )
        fingerprints.append((flipped + 2**63) % 2**64 - 2**63)
    edges_df = build_fingerprint_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), distance
    )
    groups = reference_components(fingerprints, distance)
    assert dict(find_component_roots(edges_df).collect()) == {
        v: min(group) for v, group in groups.items() if v != min(group)
    }


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = with_clashing_columns(
        documents(spark, edge_case_rows() + [(100 + n, prose(9)) for n in range(300)])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [n for (n,) in rows(deduped_df, "doc_id")] == [
        -9,
        1,
        1,
        2,
        5,
        6,
        8,
        100,
        2**62,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
