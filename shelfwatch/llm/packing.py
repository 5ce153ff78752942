"""Pack document pieces into sequences using sum-of-squares bin packing (Csirik et al., 2006).

If N(g) is the number of open sequences with a gap of exactly g tokens, each piece is placed to minimise the
sum of N(g)**2. This keeps all gap sizes available, so later pieces tend to find an exact fit. Pieces are placed
longest first, and a new sequence is opened only when a piece fits no open one. Each task packs a random shard
of bounded size, which has the same length distribution as the whole corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
)

from shelfwatch.llm.batches import one_group_per_task
from shelfwatch.runtime import materialize_to_parquet

SEQUENCE_LENGTH = 1024
END_ID = 2


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_size: int = 16_384
) -> DataFrame:
    """Add `sequence_id` and `offset` to every row of `pieces`, whose `length` must be between 1 and `capacity`.

    Pieces are contiguous from offset 0 within a sequence. Duplicate rows are packed separately and sharded like
    any other rows. Other columns pass through, except `shard` and any existing `sequence_id` or `offset`.
    """
    length = col("length")
    sequence_id = col("sequence_id")
    # Every piece starts in its own sequence. Materialise the ids so they stay stable across task retries.
    initial_cols = {
        "sequence_id": monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    unpacked = materialize_to_parquet(
        pieces.drop("shard", *initial_cols).withColumns(initial_cols)
    )
    n_total, n_valid, n_short = unpacked.agg(
        count("*"), count_if(length.between(1, capacity)), count_if(length < capacity)
    ).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces are not 1 to {capacity} tokens long."
        )

    n_shards = n_short // shard_size + 1
    short_pieces = unpacked.filter(length < capacity).withColumn(
        "shard", pmod(F.hash(sequence_id), lit(n_shards))
    )
    shards = one_group_per_task(short_pieces, "shard", n_shards)
    packed = shards.applyInArrow(
        lambda shard: _pack_shard(shard, capacity), short_pieces.schema.toNullable()
    )
    return packed.drop("shard").unionByName(unpacked.filter(length == capacity))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Assemble each sequence's `ids`, with the `doc_ids` and `offsets` of its pieces for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .withColumns(
            {
                "ids": token_ids,
                "doc_ids": col("parts.doc_id"),
                "offsets": col("parts.offset"),
            }
        )
        .drop("parts")
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack pieces in the given order. Return each piece's bin id (the index of the bin's first piece) and offset.

    Moving a bin from gap g to gap h changes the sum by 2 N(h) + 1 - (2 N(g) - 1). The 2 N(h) + 1 term is
    dropped for h = 0, because a full bin is closed. Ties are broken by the tightest fit.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in gap_counts]
    bin_ids, offsets = [], []
    for piece_index, length in enumerate(lengths):
        residual_gaps = np.flatnonzero(gap_counts[length:])
        if len(residual_gaps):
            cost_deltas = 2 * (
                gap_counts[residual_gaps] - gap_counts[residual_gaps + length]
            ) + (residual_gaps > 0)
            gap = int(residual_gaps[cost_deltas.argmin()]) + length
            gap_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap, bin_id = capacity, piece_index
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return bin_ids, offsets


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by([("length", "descending"), ("sequence_id", "ascending")])
    bin_ids, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
    packed_cols = {
        "sequence_id": shard["sequence_id"].take(bin_ids),
        "offset": pa.array(offsets, pa.int64()),
    }
    return pa.table(dict(zip(shard.column_names, shard.columns)) | packed_cols)
