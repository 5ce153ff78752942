"""Sorted runs of short strings, with front coding for the shuffle and a merge that skips known common prefixes.

For each string, a run stores the length of its longest common prefix (LCP) with the preceding
string. See Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import zstandard

# Source of a string: its text key, its position in that text, and its byte counts after and before that position.
# If the text continues with overlapping repeats of the string, `echo` is the distance to the last repeat.
# `is_crowded` flags a hot prefix, for which more bytes are used to choose the bucket.
ORIGIN_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("position", "<i4"),
        ("echo", "<i4"),
        ("after", "u1"),
        ("before", "u1"),
        ("is_crowded", "?"),
    ]
)

_EXHAUSTED = -1
_STRINGS_PER_LANE = 192
_WORD_BYTES = 8
_ZSTD_LEVEL = 5


class Run(NamedTuple):
    """Strings in ascending order, stored as the rows of a byte matrix, with their `lcps` and `origins`."""

    strings: np.ndarray
    lcps: np.ndarray
    origins: np.ndarray

    def take(self, rows: np.ndarray) -> "Run":
        """Select rows by ascending index. Each new LCP is the minimum of the LCPs between consecutive selected rows."""
        lcps = np.zeros(len(rows), self.lcps.dtype)
        if len(rows) > 1:
            lcps[1:] = np.minimum.reduceat(self.lcps[: rows[-1] + 1], rows[:-1] + 1)
        return Run(self.strings.take(rows, axis=0), lcps, self.origins.take(rows))


def build_sorted_run(strings: np.ndarray, origins: np.ndarray) -> Run:
    """Sort strings in memory and compute their LCPs."""
    order = np.argsort(_to_sort_keys(strings), kind="stable")
    strings = strings.take(order, axis=0)
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return Run(strings, mismatches.argmax(axis=1).astype(np.uint8), origins.take(order))


def encode_run(run: Run, data_mask: np.ndarray) -> bytes:
    """Serialise a run with front coding, omitting common prefixes and padding (where `data_mask` is false)."""
    suffix_bytes = run.strings[
        data_mask
        & (np.arange(run.strings.shape[1], dtype=np.uint8) >= run.lcps[:, None])
    ]
    planes = np.vstack(
        [run.lcps, run.origins.view(np.uint8).reshape(-1, ORIGIN_DTYPE.itemsize).T]
    )
    # Compress each byte plane as a separate block so that it gets its own entropy code.
    compressor = zstandard.ZstdCompressor(_ZSTD_LEVEL).compressobj(
        planes.size + suffix_bytes.size
    )
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(
        [
            len(run.lcps).to_bytes(4),
            *blocks,
            compressor.compress(suffix_bytes),
            compressor.flush(),
        ]
    )


def decode_runs(
    blobs: Sequence[bytes], get_data_mask: Callable[[np.ndarray], np.ndarray]
) -> tuple[Run, np.ndarray]:
    """Return the decoded runs, concatenated, and their offsets. `get_data_mask` maps origins to a non-padding mask."""
    sizes = [int.from_bytes(blob[:4]) for blob in blobs]
    offsets = np.cumsum([0, *sizes])
    width = get_data_mask(np.zeros(0, ORIGIN_DTYPE)).shape[1]
    strings, lcps, origins = (
        np.zeros(offsets[-1], dtype)
        for dtype in ((np.uint8, width), np.uint8, ORIGIN_DTYPE)
    )
    decompressor = zstandard.ZstdDecompressor()
    columns = np.arange(width, dtype=np.uint8)
    for blob, start, size in zip(blobs, offsets, sizes):
        header, suffix_bytes = np.split(
            np.frombuffer(decompressor.decompress(blob[4:]), np.uint8),
            [size * (1 + ORIGIN_DTYPE.itemsize)],
        )
        rows = slice(start, start + size)
        planes = header.reshape(-1, size)
        lcps[rows], origins[rows] = (
            planes[0],
            planes[1:].T.copy().view(ORIGIN_DTYPE).ravel(),
        )
        strings[rows][
            get_data_mask(origins[rows]) & (columns >= lcps[rows, None])
        ] = suffix_bytes

    # Restore common prefixes column by column, forward-filling from the last string that stored the byte explicitly.
    fill_rows = np.arange(len(lcps))
    for column in range(lcps.max()):
        fill_rows = fill_rows[lcps[fill_rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(lcps[fill_rows - 1] <= column, fill_rows - 1, 0)
        )
        strings[fill_rows, column] = strings[source_rows, column]
    return Run(strings, lcps, origins), offsets


def merge(runs: Run, offsets: np.ndarray) -> Run:
    """Merge concatenated runs, delimited by `offsets`, using LCP-aware loser trees.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. Along the
    winner's path to the root, all of these LCPs are relative to the last output string. The longer LCP therefore
    wins without reading the strings, and on a tie the comparison resumes after the known common prefix.

    Splitters range-partition the runs into lanes of similar size. Each lane has its own tree, and all trees
    advance in lockstep so that comparisons are vectorised across lanes.
    """
    size = len(runs.lcps)
    leaves = 1 << max(len(offsets) - 2, 1).bit_length()
    lane_bounds = _compute_lane_bounds(runs.strings, offsets, leaves)
    starts, stops = lane_bounds[:-1], lane_bounds[1:]
    leaf_by_row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + leaves
    successor_lcps = np.append(runs.lcps[1:], 0).astype(np.int16)
    successor_lcps[stops[stops > starts] - 1] = _EXHAUSTED
    comparator = _StringComparator(runs.strings)

    losers = np.zeros(starts.shape, np.int64)
    loser_lcps = np.zeros(starts.shape, np.int16)
    rows = starts.ravel()
    lcps = np.where(stops > starts, 0, _EXHAUSTED).astype(np.int16).ravel()
    while len(rows) > len(starts):
        rows, lcps, level_losers, level_lcps = comparator.play(
            rows[::2], lcps[::2], rows[1::2], lcps[1::2]
        )
        nodes = slice(len(rows) // len(starts), 2 * len(rows) // len(starts))
        losers[:, nodes], loser_lcps[:, nodes] = level_losers.reshape(
            len(starts), -1
        ), level_lcps.reshape(len(starts), -1)

    losers = losers.ravel()
    loser_lcps = loser_lcps.ravel()
    order = np.zeros(size, np.int64)
    merged_lcps = np.zeros(size, np.uint8)
    lane_starts = (starts - lane_bounds[0]).sum(axis=1)
    tree_offsets = np.arange(len(starts)) * leaves
    output_rows = lane_starts
    while (is_active := lcps != _EXHAUSTED).any():
        tree_offsets = tree_offsets[is_active]
        output_rows = output_rows[is_active]
        rows = rows[is_active]
        lcps = lcps[is_active]
        order[output_rows], merged_lcps[output_rows] = rows, lcps
        nodes = leaf_by_row[rows]
        output_rows = output_rows + 1
        lcps = successor_lcps[rows]
        rows = rows + 1
        for level in range(1, leaves.bit_length()):
            parents = tree_offsets + (nodes >> level)
            rows, lcps, losers[parents], loser_lcps[parents] = comparator.play(
                rows, lcps, losers[parents], loser_lcps[parents]
            )

    boundaries = lane_starts[(lane_starts > 0) & (lane_starts < size)]
    merged_lcps[boundaries] = comparator.compare(
        order[boundaries - 1], order[boundaries], np.zeros(len(boundaries), np.int16)
    )[0]
    return Run(runs.strings.take(order, axis=0), merged_lcps, runs.origins.take(order))


class _StringComparator:
    """Vectorised string comparator that reads eight bytes per step."""

    def __init__(self, strings: np.ndarray):
        self.width = strings.shape[1]
        padded = np.append(strings, np.zeros(_WORD_BYTES, np.uint8))
        self.words = np.ndarray(strings.size + 1, "<u8", padded, strides=1)

    def play(
        self, a: np.ndarray, a_lcps: np.ndarray, b: np.ndarray, b_lcps: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """For each pair, return the smaller string's row and LCP, then the larger string's row and its LCP with the smaller."""
        a_wins = a_lcps > b_lcps
        winner_lcps = np.maximum(a_lcps, b_lcps)
        loser_lcps = np.minimum(a_lcps, b_lcps)
        tied = np.flatnonzero((a_lcps == b_lcps) & (a_lcps != _EXHAUSTED))
        loser_lcps[tied], a_wins[tied] = self.compare(a[tied], b[tied], a_lcps[tied])
        winners = b + (a - b) * a_wins
        return winners, winner_lcps, a + b - winners, loser_lcps

    def compare(
        self, a: np.ndarray, b: np.ndarray, prefix_len: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For pairs known to share `prefix_len` leading bytes, return their LCPs and whether `a` may sort first."""
        left = self.words[a * self.width + prefix_len]
        right = self.words[b * self.width + prefix_len]
        diff_bits = left ^ right
        matching_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        lcps = np.minimum(prefix_len + matching_bytes, self.width)
        a_first = left.byteswap() <= right.byteswap()
        unresolved = np.flatnonzero((diff_bits == 0) & (lcps < self.width))
        if len(unresolved):
            lcps[unresolved], a_first[unresolved] = self.compare(
                a[unresolved], b[unresolved], lcps[unresolved]
            )
        return lcps, a_first


def _compute_lane_bounds(
    strings: np.ndarray, offsets: np.ndarray, leaves: int
) -> np.ndarray:
    """Return a lane-by-leaf matrix of each lane's start index in each run. The final row holds the end indices.

    Ties are broken by row index, so any number of identical strings can be spread across lanes.
    """
    keys, oversampling = _to_sort_keys(strings), 8
    sample_rows = np.arange(
        0, len(keys), max(_STRINGS_PER_LANE, leaves) // oversampling
    )
    splitter_rows = sample_rows[np.argsort(keys[sample_rows], kind="stable")][
        oversampling::oversampling
    ]
    splitters = keys[splitter_rows]
    lane_bounds = np.zeros((len(splitter_rows) + 2, leaves), np.int64)
    for leaf, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        lower, upper = (
            start + np.searchsorted(keys[start:stop], splitters, side)
            for side in ("left", "right")
        )
        lane_bounds[0, leaf], lane_bounds[1:-1, leaf], lane_bounds[-1, leaf] = (
            start,
            np.clip(splitter_rows, lower, upper),
            stop,
        )
    return lane_bounds


def _to_sort_keys(strings: np.ndarray) -> np.ndarray:
    return strings.view(f"S{strings.shape[1]}").ravel()
