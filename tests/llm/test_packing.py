"""Test token chunks against the reference tokenizer, and packing against the sum-of-squares rule and lower bound."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from shelfwatch.llm.corpus import read_corpus
from shelfwatch.llm.packing import pack_pieces, pack_sum_of_squares, assemble_sequences
from shelfwatch.llm.queries import packed_pieces
from shelfwatch.llm.tokens import tokenize_documents, tokenizer_path
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import documents, edge_case_rows, with_clashing_columns
from tests.llm.plain import reference_chunks, sequence_lengths


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, vocabulary):
    rng = random.Random(0)
    path = tokenizer_path(vocabulary)
    fragments = [
        *" \n\t.,'  \u0085é中😀7",
        " ",
        "  ",
        "the",
        "It",
        "'s",
        "'ll",
        "...",
        "\n\n",
        "<|endoftext|>",
    ]
    records = edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=n % 60))) for n in range(1500)
    ]
    chunks_df = tokenize_documents(
        with_clashing_columns(documents(spark, records)), path, 2, 32
    )
    assert_same_rows(chunks_df.collect(), reference_chunks(records, 32, path))


def test_query_packs_all_chunks_near_lower_bound(spark, medium_dir):
    packed_df = packed_pieces(spark, medium_dir)
    expected = reference_chunks(rows(read_corpus(spark, medium_dir)), 1024)
    actual = rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    assert_same_rows(actual, [(*chunk, zlib.crc32(ids)) for *chunk, ids in expected])
    lengths = sequence_lengths(packed_df, 1024)
    assert len(lengths) <= 1.01 * sum(lengths) / 1024


def test_edge_case_chunks_round_trip_through_sequences(spark):
    records = edge_case_rows() + [(50, "the same row")] * 400
    packed_df = pack_pieces(
        tokenize_documents(documents(spark, records), tokenizer_path(), 2, 64),
        64,
        shard_size=100,
    )
    sequence_lengths(packed_df, 64)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert_same_rows(
        unpacked, [(chunk[0], chunk[-1]) for chunk in reference_chunks(records, 64)]
    )


def test_each_placement_minimises_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    lengths = random.Random(1).choices(range(1, 21), k=600)
    gaps = {}
    for length, bin_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        costs = [
            sum_of_squares(gaps | {candidate: gap - length})
            for candidate, gap in gaps.items()
            if gap >= length
        ]
        assert offset == 20 - gaps.get(bin_id, 20) and (bin_id in gaps) == bool(costs)
        gaps[bin_id] = 20 - offset - length
        assert not costs or sum_of_squares(gaps) == min(costs)


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks_df = spark.range(1, 9).withColumns(
        {"length": col("id"), "offset": lit("x"), "shard": lit("x")}
    )
    assert (
        rows(pack_pieces(chunks_df, 9), "id") == rows(chunks_df, "id")
        and sequence_lengths(pack_pieces(chunks_df, 9), 9) == [9] * 4
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(chunks_df, 7)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_documents(documents(spark, []), tokenizer_path(), 2, 1024)
        ).collect()
        == []
    )
