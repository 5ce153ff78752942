"""Deduplicate substrings across documents with a distributed suffix merge sort, keeping the earliest document's copy.

1. Each task sorts the anchored suffixes (`anchors`) of its texts and shuffles them as front-coded runs
   (`suffix_runs`) to buckets keyed by their leading bytes.
2. Each bucket merges its runs with loser trees, producing its partition of the sparse suffix array and the LCPs
   used to find duplicate windows. Comparisons use bytes rather than hashes, so the result is exact.
3. The spans of the duplicate windows are grouped by document and removed.

Identical strings are deduplicated at every stage, and only those from the earliest document are forwarded. A
passage shared by a third of the corpus therefore reaches its bucket once per run. With more buckets than `fan_out`,
steps 1 and 2 repeat over multiple levels, which keeps runs long and the fan-in of each merge small.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.llm import suffix_runs
from shelfwatch.llm.anchors import SLOT_BITS, WindowLayout, hash_words
from shelfwatch.llm.batches import (
    array_from_bytes,
    flatten_bytes,
    one_group_per_task,
    owners,
)
from shelfwatch.llm.corpus import text_or_empty, texts
from shelfwatch.llm.suffix_runs import Run
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import limit_arrow_batch_size, materialize_to_parquet

# Shuffle records hold encoded runs and the spans (start and end, 32 bits each) of duplicates found so far.
_SHUFFLE_SCHEMA = pa.schema(
    {"group": pa.int32(), "run": pa.binary(), "spans": pa.binary()}
)
_SPAN_DTYPE = np.dtype([("doc", "<i8"), ("variant", "<i8"), ("span", "<i8")])
_SPAN_SCHEMA = pa.schema({name: pa.int64() for name in _SPAN_DTYPE.names})
_RANGE_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_RANGE_TYPE),
        "kept": pa.binary(),
    }
)

_MAX_DOC_ID = 2**63 - 1
_BATCH_BYTES = 2**20
# A gram is hot if it occurs at least this often in the sample, which has a minimum size and grows with the bucket count.
_HOT_GRAM_THRESHOLD = 12
_SAMPLE_BYTES = 2**22
_SAMPLE_BYTES_PER_BUCKET = 2**10


class _SortPlan(NamedTuple):
    """Multi-level sort over `radix ** levels` groups. Each level appends one digit of a gram's hash to the group id."""

    windows: WindowLayout
    crowding: Broadcast
    run_bytes: int
    radix: int
    levels: int

    def first_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the anchored suffixes of a partition's texts into initial runs, `run_bytes` of text at a time."""
        buffer, buffered_bytes = [], 0
        for block in self.windows.blocks(batches):
            buffer.append(self.windows.anchored_strings(block, self.crowding.value))
            buffered_bytes += len(block.data)
            if buffered_bytes >= self.run_bytes:
                yield self._sorted_parcels(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield self._sorted_parcels(buffer)

    def exchange(
        self,
        runs_df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        output_schema: pa.Schema,
    ) -> DataFrame:
        """Shuffle records by `group` and apply `func` to each group."""
        grouped = one_group_per_task(runs_df, "group", self.radix**self.levels)
        return grouped.applyInArrow(
            lambda group: func(group), from_arrow_schema(output_schema)
        )

    def deal_on(self, level: int, records: pa.Table) -> pa.Table:
        """Merge a group's runs and repartition the result by the next hash digit."""
        run, duplicate_spans = self._merged(records)
        partition_runs = map(
            run.take,
            self._split(self.windows.gram_hashes(run.strings, run.origins, level + 1)),
        )
        return pa.Table.from_batches(
            [
                self._parcels(
                    records["group"][0].as_py(),
                    partition_runs,
                    _merge_spans(duplicate_spans),
                )
            ]
        )

    def findings(self, records: pa.Table) -> pa.Table:
        """Merge a bucket's runs and return its duplicate spans, including those forwarded from earlier stages."""
        run, duplicate_spans = self._merged(records)
        spans = _merge_spans(
            np.concatenate(
                [duplicate_spans, _find_duplicate_windows(run, self.windows)]
            )
        )
        return pa.table({name: spans[name] for name in _SPAN_DTYPE.names})

    def _sorted_parcels(
        self, buffer: list[tuple[np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        strings, origins = map(np.concatenate, zip(*buffer))
        buffer.clear()
        partitions = self._split(self.windows.gram_hashes(strings, origins, 1))
        partition_runs = (
            suffix_runs.build_sorted_run(strings.take(rows, axis=0), origins.take(rows))
            for rows in partitions
        )
        return self._parcels(
            TaskContext.get().partitionId(), partition_runs, np.zeros(0, _SPAN_DTYPE)
        )

    def _split(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Split row indices into `radix` partitions by their 32-bit hashes."""
        digits = (hashes.astype(np.int64) * self.radix >> 32).astype(np.uint16)
        return np.split(
            np.argsort(digits, kind="stable"),
            np.cumsum(np.bincount(digits, minlength=self.radix))[:-1],
        )

    def _parcels(
        self, group_id: int, partition_runs: Iterable[Run], prior_spans: np.ndarray
    ) -> pa.RecordBatch:
        """Build shuffle records, routing new duplicate spans to their strings' partition and `prior_spans` by document.

        A retried task may split its runs differently, but each group still receives the same windows.
        """
        run_blobs = []
        span_blobs = []
        span_partitions = self._split(
            hash_words([prior_spans["doc"].astype(np.uint32)], 0)
        )
        for (run, duplicate_spans), span_rows in zip(
            map(_deduplicate_run, partition_runs), span_partitions
        ):
            run_blobs.append(
                suffix_runs.encode_run(run, self.windows.is_filled(run.origins))
                if len(run.lcps)
                else None
            )
            span_blobs.append(
                duplicate_spans.tobytes() + prior_spans.take(span_rows).tobytes()
            )
        target_groups = (
            group_id * self.radix + np.arange(self.radix)
        ) % self.radix**self.levels
        return pa.record_batch(
            [target_groups, run_blobs, span_blobs], schema=_SHUFFLE_SCHEMA
        )

    def _merged(self, records: pa.Table) -> tuple[Run, np.ndarray]:
        """Merge and deduplicate a group's runs. Return the merged run and all duplicate spans found so far."""
        if run_blobs := records["run"].drop_null().to_pylist():
            merged_run = suffix_runs.merge(
                *suffix_runs.decode_runs(run_blobs, self.windows.is_filled)
            )
        else:
            width = self.windows.length + self.windows.lead
            merged_run = suffix_runs.build_sorted_run(
                np.zeros((0, width), np.uint8), np.zeros(0, suffix_runs.ORIGIN_DTYPE)
            )
        run, duplicate_spans = _deduplicate_run(merged_run)
        return run, np.concatenate(
            [
                np.frombuffer(b"".join(records["spans"].to_pylist()), _SPAN_DTYPE),
                duplicate_spans,
            ]
        )


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, run_bytes: int = 2**23, fan_out: int = 1024
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs in a document with a smaller id.

    For each row, return `doc_id`, `n_bytes`, `removed` (maximal `start`, `end` ranges of UTF-8 bytes) and `kept` (the
    remaining bytes, which may be cut mid-character). Matches are found in the original input and never span documents.
    `run_bytes` (the amount of text a task sorts or merges at once) and `fan_out` do not affect the result.

    Null text is treated as empty. Rows sharing an id are not deduplicated against each other, and each gets its own result.
    A null id is treated as the maximum id. Other columns are ignored.
    """
    if not (4 <= length <= 128 and 2 <= fan_out < 2**16):
        raise ValueError("length must be 4 to 128, and fan_out 2 to 65535.")
    keyed_df = limit_arrow_batch_size(_assign_text_keys(docs))
    windows = WindowLayout(length)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_buckets = max(
        total_bytes / run_bytes, docs.sparkSession.sparkContext.defaultParallelism, 2
    )
    levels = math.ceil(math.log(n_buckets, fan_out))
    sample_df = keyed_df.sample(
        min((_SAMPLE_BYTES + _SAMPLE_BYTES_PER_BUCKET * n_buckets) / total_bytes, 1.0),
        seed=0,
    )
    plan = _SortPlan(
        windows,
        _estimate_gram_skew(sample_df, windows),
        run_bytes,
        math.ceil(n_buckets ** (1 / levels)),
        levels,
    )

    runs_df = keyed_df.drop("doc_id").mapInArrow(
        lambda batches: plan.first_runs(batches), from_arrow_schema(_SHUFFLE_SCHEMA)
    )
    for level in range(1, levels):
        runs_df = plan.exchange(runs_df, partial(plan.deal_on, level), _SHUFFLE_SCHEMA)
    duplicates_df = plan.exchange(runs_df, plan.findings, _SPAN_SCHEMA)
    spans_df = duplicates_df.groupBy("doc", "variant").agg(
        collect_set("span").alias("spans")
    )
    joined_df = keyed_df.mapInArrow(_compress_texts, keyed_df.schema).join(
        prepare_for_skew_join(spans_df), ["doc", "variant"], "left"
    )
    return joined_df.select("doc_id", "bytes", "spans").mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def _assign_text_keys(docs: DataFrame) -> DataFrame:
    """Key each text by (`doc`, `variant`). Unless the id is duplicated, `variant` is 0 and compresses away in the shuffle."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc")
    duplicate_ids_df = materialize_to_parquet(
        docs.groupBy(doc_key).count().where("count > 1")
    )
    texts_df = texts(docs).select(
        col("doc_id").cast("long"),
        doc_key,
        text_or_empty().cast("binary").alias("bytes"),
    )
    variant = when(isnull("count"), 0).otherwise(xxhash64("bytes"))
    return texts_df.join(duplicate_ids_df, "doc", "left").select(
        "doc_id", "doc", variant.alias("variant"), "bytes"
    )


def _estimate_gram_skew(sample_df: DataFrame, windows: WindowLayout) -> Broadcast:
    """Broadcast a fixed-size table of frequency tiers per hash slot. Hot grams start at tier 1, with one tier per factor of 4.

    Like the splitters of a sample sort, the table only affects load balancing, never the result.
    """

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in windows.blocks(batches):
            slots, counts = np.unique(
                windows.gram_slots(block.data), return_counts=True
            )
            yield pa.record_batch({"slot": slots.astype(np.int32), "seen": counts})

    counts_df = (
        sample_df.mapInArrow(count_slots, "slot int, seen long")
        .groupBy("slot")
        .agg(F.sum("seen").alias("seen"))
    )
    hot_slots = counts_df.where(col("seen") >= _HOT_GRAM_THRESHOLD).toArrow()
    tiers = np.zeros(2**SLOT_BITS, np.uint8)
    tiers[hot_slots["slot"].to_numpy()] = (
        1 + np.log2(hot_slots["seen"].to_numpy() / _HOT_GRAM_THRESHOLD) // 2
    )
    return sample_df.sparkSession.sparkContext.broadcast(tiers)


def _deduplicate_run(run: Run) -> tuple[Run, np.ndarray]:
    """Drop strings that also occur in an earlier document. Return the remaining run and the dropped spans.

    Zero bytes in a text are indistinguishable from padding, so the `before` and `after` lengths must also match.
    """
    after = run.origins["after"]
    before = run.origins["before"]
    is_group_start = (
        (run.lcps < run.strings.shape[1])
        | (after != np.roll(after, 1))
        | (before != np.roll(before, 1))
    )
    is_duplicate = _is_later_document(run.origins["doc"], is_group_start)
    dropped = run.origins[is_duplicate]
    spans = _build_spans(
        dropped,
        dropped["position"] - dropped["before"],
        dropped["position"] + dropped["echo"] + dropped["after"],
    )
    return run.take(np.flatnonzero(~is_duplicate)), spans


def _find_duplicate_windows(run: Run, windows: WindowLayout) -> np.ndarray:
    """Return the spans of windows that also occur in an earlier document even though the full strings differ.

    Two windows starting `offset` bytes before their anchors are equal if those `offset` bytes match and
    the LCPs show that their suffixes match for the rest of the window.
    """
    spans = [np.zeros(0, _SPAN_DTYPE)]
    rows = np.arange(len(run.lcps))
    max_neighbour_lcps = np.maximum(run.lcps, np.roll(run.lcps, -1))
    after = run.origins["after"].copy()
    before = run.origins["before"].copy()
    for offset in range(windows.lead, -1, -1):
        suffix_len = windows.length - offset
        rows = rows[max_neighbour_lcps[rows] >= suffix_len]
        has_window = (before[rows] >= offset) & (after[rows] >= suffix_len)
        group_ids = np.cumsum(run.lcps[rows] < suffix_len)[has_window]
        candidate_rows = rows[has_window]
        prefixes = run.strings[candidate_rows, run.strings.shape[1] - offset :]
        keys = np.hstack(
            [group_ids.astype(">u4").view(np.uint8).reshape(-1, 4), prefixes]
        )
        key_run = suffix_runs.build_sorted_run(keys, run.origins.take(candidate_rows))
        duplicates = key_run.origins[
            _is_later_document(key_run.origins["doc"], key_run.lcps < keys.shape[1])
        ]
        spans.append(
            _build_spans(
                duplicates,
                duplicates["position"] - offset,
                duplicates["position"] + duplicates["echo"] + suffix_len,
            )
        )
    return np.concatenate(spans)


def _is_later_document(doc_ids: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose document id exceeds the minimum of their contiguous group."""
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _build_spans(
    origins: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    spans = np.zeros(len(origins), _SPAN_DTYPE)
    spans["doc"], spans["variant"] = origins["doc"], origins["variant"]
    spans["span"] = starts.astype(np.int64) << 32 | ends
    return spans


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each text."""
    spans = spans.take(np.lexsort([spans["span"], spans["variant"], spans["doc"]]))
    is_new_text = (spans["doc"] != np.roll(spans["doc"], 1)) | (
        spans["variant"] != np.roll(spans["variant"], 1)
    )
    text_offsets = np.cumsum(is_new_text) << 32
    first_rows, ends = _merge_intervals(
        text_offsets + (spans["span"] >> 32),
        text_offsets + spans["span"].astype(np.uint32),
    )
    return _build_spans(
        spans.take(first_rows),
        spans["span"][first_rows] >> 32,
        ends - text_offsets[first_rows],
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge intervals sorted by start. Return the first input index and the end of each merged interval."""
    first_rows = np.flatnonzero(
        starts > np.append(-1, np.maximum.accumulate(ends))[:-1]
    )
    return first_rows, np.maximum.reduceat(ends, first_rows)


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before the span join, making them a third smaller than with shuffle compression alone."""
    compressor = zstandard.ZstdCompressor(1)
    for batch in batches:
        frames = pa.array(
            [compressor.compress(text.as_buffer()) for text in batch["bytes"]],
            pa.binary(),
        )
        yield batch.set_column(batch.schema.get_field_index("bytes"), "bytes", frames)


def _decompress_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    frames = batch["bytes"].to_pylist()
    slice_ids = np.cumsum([*map(zstandard.frame_content_size, frames)]) // _BATCH_BYTES
    for start, stop in pairwise(
        np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    ):
        decompressed = pa.array(
            map(decompressor.decompress, frames[start:stop]), pa.binary()
        )
        yield batch[start:stop].set_column(
            batch.schema.get_field_index("bytes"), "bytes", decompressed
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(map(_decompress_texts, batches)):
        data, offsets = flatten_bytes(batch["bytes"])
        spans = np.zeros(len(batch["spans"].flatten()), _SPAN_DTYPE)
        spans["doc"], spans["span"] = (
            owners(batch["spans"]),
            batch["spans"].flatten().to_numpy(),
        )
        spans = _merge_spans(spans)
        rows = spans["doc"]
        starts = spans["span"] >> 32
        ends = spans["span"] & (2**32 - 1)

        boundaries = np.column_stack([starts, ends]) + offsets[rows, None]
        keep_mask = np.repeat(
            np.arange(boundaries.size + 1) % 2 == 0,
            np.diff(boundaries.ravel(), prepend=0, append=len(data)),
        )
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        kept_bytes = array_from_bytes(
            data[keep_mask],
            offsets - np.append(0, np.cumsum(ends - starts))[span_offsets],
            pa.binary(),
        )
        removed_ranges = pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], type=_RANGE_TYPE)
        )
        yield pa.record_batch(
            [batch["doc_id"], np.diff(offsets), removed_ranges, kept_bytes],
            schema=_RESULT_SCHEMA,
        )
