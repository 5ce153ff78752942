"""Pass rows to Python in batches that bound task memory, and view them as flat NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

_MAX_TASKS = 2**17


def one_group_per_task(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based int column, spreading groups evenly over tasks. Hash partitioning would cause skew."""
    return df.repartitionById(min(n_groups, _MAX_TASKS), group_col).groupBy(group_col)


def value_bounds(values: pa.Array) -> np.ndarray:
    """Return the buffer offset of each string or list, followed by the end offset of the last one."""
    offsets = np.frombuffer(values.buffers()[1], _offset_dtype(values.type))
    return offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and the offsets that delimit them."""
    offsets = value_bounds(strings)
    return (
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """View `data` as an Arrow string or binary array delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(_offset_dtype(data_type))),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def iter_batch_slices(
    values: pa.Array, max_size: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of strings or lists of up to `max_size` bytes or elements. An oversized value gets its own slice."""
    start = 0
    offsets = value_bounds(values) if len(values) else None
    while start < len(values):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def owners(values: pa.Array) -> np.ndarray:
    """Return the row index of each string byte or list element."""
    return np.repeat(np.arange(len(values)), np.diff(value_bounds(values)))


def histograms(
    row_indices: np.ndarray, codes: np.ndarray, n_rows: int, n_codes: int
) -> np.ndarray:
    """Count the occurrences of each code per row."""
    return np.bincount(
        row_indices * n_codes + codes, minlength=n_rows * n_codes
    ).reshape(n_rows, n_codes)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _offset_dtype(data_type: pa.DataType) -> type:
    is_large = (
        pa.types.is_large_string(data_type)
        or pa.types.is_large_binary(data_type)
        or pa.types.is_large_list(data_type)
    )
    return np.int64 if is_large else np.int32
