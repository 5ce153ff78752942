"""Test the corpus pipeline stages, running each on the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfwatch.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from shelfwatch.runtime import materialize_to_parquet
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import documents, labels, edge_case_rows, with_clashing_columns
from tests.llm.plain import (
    reference_counts,
    reference_groups,
    reference_chunks,
    reference_spans,
    sequence_lengths,
)


def test_each_stage_transforms_its_input(spark, medium_dir):
    dfs = [read_corpus(spark, medium_dir)]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize_to_parquet(stage(spark, dfs[-1], medium_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    raw, filtered, deduped, sanitised, mixed = map(rows, dfs[:-1])

    assert set(filtered) < {
        row for row in raw if not reference_counts(*row[:2])[-1]
    } and len(filtered) > 0.8 * len(raw)
    assert (
        deduped
        == [
            row
            for row, (doc_id, _, group) in zip(filtered, reference_groups(filtered))
            if doc_id == group
        ]
        != filtered
    )
    assert [old != new for old, new in zip(deduped, sanitised, strict=True)] == [
        bool(reference_spans(r[1])) for r in deduped
    ]
    assert all(
        not reference_spans(text) and n_chars == len(text)
        for _, text, _, _, n_chars in sanitised
    )
    assert set(mixed) < set(sanitised) and set(Counter(mixed).values()) == {1, 2}
    assert_same_rows(
        rows(dfs[-1], "doc_id", "piece", "start", "length", "ids"),
        reference_chunks(mixed, 1024),
    )
    assert max(sequence_lengths(dfs[-1], 1024)) == 1024


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_extra_columns(spark, small_dir, name, stage):
    result_df = stage(
        spark, with_clashing_columns(documents(spark, edge_case_rows())), small_dir
    )
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert (6,) in rows(result_df, "doc_id")


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
