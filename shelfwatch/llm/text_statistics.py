"""Language-agnostic, document-level text quality features, transformed to be roughly normally distributed."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfwatch.llm.batches import (
    to_list_array,
    flatten_bytes,
    histograms,
    owners,
    iter_batch_slices,
)

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@\\^_|~[]{}",
    "line_breaks": "\n",
}
STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "stutters",
    "repeated_lines",
    *BYTE_CLASSES,
)

_SHORT_WORD_BYTES = 3
_SHARE_FLOOR = 0.002
_BATCH_BYTES = 2**18


def text_statistics(text: Column) -> Column:
    """Return the `STATISTICS` of a non-null text: log-scaled word count and mean word length, then ratios as log odds."""
    return arrow_udf(_compute_statistics, "array<double>")(text)


def _compute_statistics(strings: pa.Array) -> pa.Array:
    features = np.zeros((len(strings), len(STATISTICS)))
    for batch_slice in iter_batch_slices(strings, _BATCH_BYTES):
        features[batch_slice] = np.column_stack(
            _compute_feature_columns(strings[batch_slice])
        )
    return to_list_array(features)


def _compute_feature_columns(strings: pa.Array) -> list[np.ndarray]:
    def sum_by_row(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(strings))

    def count_distinct_by_row(keys: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(keys)
        return sum_by_row(sorted_keys[np.diff(sorted_keys, prepend=-1) != 0] >> 32)

    word_keys, word_sizes = _part_keys_and_sizes(pc.ascii_split_whitespace(strings))
    line_keys, _ = _part_keys_and_sizes(pc.split_pattern(strings, "\n"))
    word_rows = word_keys >> 32
    n_words = sum_by_row(word_rows)
    n_lines = sum_by_row(line_keys >> 32)
    byte_counts = histograms(
        owners(strings), flatten_bytes(strings)[0], len(strings), 256
    )
    return [
        np.log1p(n_words),
        np.log1p(sum_by_row(word_rows, word_sizes) / np.maximum(n_words, 1)),
        _log_odds(sum_by_row(word_rows, word_sizes <= _SHORT_WORD_BYTES), n_words),
        _log_odds(count_distinct_by_row(word_keys), n_words + 1),
        _log_odds(sum_by_row(word_rows, np.diff(word_keys, prepend=-1) == 0), n_words),
        _log_odds(n_lines - count_distinct_by_row(line_keys), n_lines),
        *(
            _log_odds(
                byte_counts[:, list(chars.encode())].sum(axis=1),
                byte_counts.sum(axis=1),
            )
            for chars in BYTE_CLASSES.values()
        ),
    ]


def _part_keys_and_sizes(part_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and byte sizes of non-empty parts. Each key packs the row index above a 32-bit dictionary index."""
    parts = part_lists.flatten()
    keys = owners(part_lists) << 32 | parts.dictionary_encode().indices.to_numpy()
    sizes = pc.binary_length(parts).to_numpy()
    return keys[sizes > 0], sizes[sizes > 0]


def _log_odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    ratio = counts / np.maximum(totals, 1)
    return np.log((ratio + _SHARE_FLOOR) / (1 - ratio + _SHARE_FLOOR))
