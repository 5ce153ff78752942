"""Select the subset of suffixes that must be sorted to find every duplicate window in a corpus.

A window's anchor is the start of its lowest-hashing n-gram (a minimiser: Roberts et al., 2004). It depends
only on the window's own bytes, so identical windows have their anchors at the same offset, and adjacent
windows usually share an anchor. One string represents all windows of an anchor: the suffix starting at the
anchor, padded to the window length, followed by the bytes preceding the anchor. Every window is covered.

Strings are partitioned into buckets by their gram. Two measures limit skew from frequent grams: a window
prefers its least frequent gram, and a window with only hot grams is partitioned by a wider byte range.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfwatch.llm.suffix_runs import ORIGIN_DTYPE

SLOT_BITS = 22

_BLOCK_BYTES = 2**17
# The odd multipliers of the MurmurHash3 finaliser.
_HASH_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


class Block(NamedTuple):
    """Text chunks concatenated in `data` and delimited by `bounds`, with the origin of each chunk's first byte."""

    data: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray


class WindowLayout(NamedTuple):
    """The layout of the strings that represent windows of `length` bytes."""

    length: int

    @property
    def gram(self) -> int:
        """The gram size: the number of bytes, starting at an anchor, that all of its windows contain."""
        return min(12, self.length // 4 * 4)

    @property
    def lead(self) -> int:
        """The maximum offset of an anchor within a window."""
        return self.length - self.gram

    @property
    def wide_gram(self) -> int:
        """The wide gram size: a byte count that fits in every window, either starting or ending with its gram."""
        return (self.length + self.gram) // 8 * 4

    def is_filled(self, origins: np.ndarray) -> np.ndarray:
        """Return a mask for each string that is true for text bytes and false for padding."""
        columns = np.arange(self.length, dtype=np.uint8)
        distances = np.arange(self.lead, 0, -1).astype(np.uint8)
        return np.hstack(
            [
                columns < origins["after"][:, None],
                distances <= origins["before"][:, None],
            ]
        )

    def gram_hashes(
        self, strings: np.ndarray, origins: np.ndarray, seed: int
    ) -> np.ndarray:
        """Hash each string's leading gram or wide gram. Strings that share a window get the same hash."""
        hashes = hash_words(strings[:, : self.gram].copy().view("<u4").T, seed)
        is_hot = origins["is_crowded"]
        hashes[is_hot] = hash_words(
            strings[is_hot, : self.wide_gram].view("<u4").T, seed
        )
        return hashes

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        """Group rows of `doc`, `variant` and `bytes` into blocks. Chunks of long texts overlap to keep windows intact."""
        chunks, origins, block_size = [], [], 0
        for batch in batches:
            for doc, variant, value in zip(
                batch["doc"].to_pylist(), batch["variant"].to_pylist(), batch["bytes"]
            ):
                text = np.frombuffer(value.as_buffer(), np.uint8)
                for start in range(0, len(text) - self.length + 1, _BLOCK_BYTES):
                    chunks.append(text[start : start + _BLOCK_BYTES + self.length - 1])
                    origins.append((doc, variant, start, 0, 0, 0, False))
                    block_size += len(chunks[-1])
                    if block_size >= _BLOCK_BYTES:
                        yield _block(chunks, origins)
                        chunks, origins, block_size = [], [], 0
        if chunks:
            yield _block(chunks, origins)

    def anchored_strings(
        self, block: Block, frequency_tiers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the strings that represent all windows of a block, and their origins."""
        anchors = self._anchors(block.data, frequency_tiers)
        anchors[(block.bounds[1:-1, None] - np.arange(1, self.length)).ravel()] = -1
        run_bounds = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        is_in_one_text = anchors[run_bounds[:-1]] >= 0
        first = run_bounds[:-1][is_in_one_text]
        last = run_bounds[1:][is_in_one_text] - 1
        chunk_ids = np.searchsorted(block.bounds, first, "right") - 1

        origins = block.origins.take(chunk_ids)
        anchors, origins["is_crowded"] = np.divmod(anchors[first], 2)
        origins["position"] += anchors - block.bounds[chunk_ids]
        origins["after"], origins["before"] = (
            last + self.length - anchors,
            anchors - first,
        )
        contexts = sliding_window_view(
            np.pad(block.data, (self.lead, self.length)), self.lead + self.length
        )[anchors]
        strings = np.roll(contexts, -self.lead, axis=1) * self.is_filled(origins).view(
            np.uint8
        )
        return _collapse_consecutive_duplicates(strings, origins, chunk_ids)

    def gram_slots(self, data: np.ndarray) -> np.ndarray:
        """Hash the gram at every position to `SLOT_BITS` bits."""
        words = np.ndarray(len(data) - 3, "<u4", data, strides=1).copy()
        n_grams = len(data) - self.gram + 1
        return hash_words(
            (words[i : i + n_grams] for i in range(0, self.gram, 4)), 0
        ) >> (32 - SLOT_BITS)

    def _anchors(self, data: np.ndarray, frequency_tiers: np.ndarray) -> np.ndarray:
        """Return the anchor of the window at every position, encoded as 2 * anchor, plus 1 if its gram is hot.

        Within a frequency tier, grams that start with a space rank first, which yields fewer anchors.
        If a wide gram starting at a hot gram would overrun the window, it is shifted back to end with that gram.
        """
        slots = self.gram_slots(data)
        ranks = frequency_tiers.take(slots) * np.uint8(2) + (
            data[: len(slots)] != ord(" ")
        )
        min_keys = (ranks.astype(np.uint32) << SLOT_BITS | slots).astype(
            np.int64
        ) << 32 | np.arange(len(slots))
        lookahead = 0
        while lookahead < self.lead:
            step = min(lookahead + 1, self.lead - lookahead)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            lookahead = lookahead + step
        encoded = min_keys.astype(np.int32) * 2
        hot_windows = np.flatnonzero(min_keys >= 2 << (SLOT_BITS + 32))
        overruns_window = (
            encoded[hot_windows] // 2 + self.wide_gram > hot_windows + self.length
        )
        encoded[hot_windows] += 1 - 2 * (self.wide_gram - self.gram) * overruns_window
        return encoded


def _block(chunks: list[np.ndarray], origins: list[tuple]) -> Block:
    return Block(
        np.concatenate(chunks),
        np.cumsum([0, *map(len, chunks)]),
        np.array(origins, ORIGIN_DTYPE),
    )


def _collapse_consecutive_duplicates(
    strings: np.ndarray, origins: np.ndarray, chunk_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first of each run of identical strings. A line of dashes would otherwise emit one string per byte."""
    is_candidate = (
        (np.diff(chunk_ids) == 0)
        & (np.diff(origins["after"]) == 0)
        & (np.diff(origins["before"]) == 0)
    )
    candidates = np.flatnonzero(is_candidate)
    is_first = np.ones(len(strings), bool)
    is_first[candidates + 1] = (strings[candidates] != strings[candidates + 1]).any(
        axis=1
    )
    first = np.flatnonzero(is_first)
    last = np.flatnonzero(np.roll(is_first, -1))
    run_origins = origins.take(first)
    run_origins["echo"] = origins["position"][last] - run_origins["position"]
    return strings.take(first, axis=0), run_origins


def hash_words(word_columns: Iterable[np.ndarray], seed: int) -> np.ndarray:
    """Hash columns of 32-bit words into a single column of 32-bit hashes."""
    hashes = np.uint32(seed)
    for column in word_columns:
        hashes = (hashes ^ column) * _HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 15
    return hashes * _HASH_MULTIPLIERS[1]
