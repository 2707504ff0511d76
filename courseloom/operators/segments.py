"""NumPy helpers for ragged arrays, stored as flat `values` and segment offsets (`bounds`)."""

import numpy as np
import pyarrow as pa

from courseloom.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the last run's end."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand (start, size) ranges into one concatenated array of indices."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from segment offsets and flat values."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def flatten(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating null lists as empty."""
    sizes = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
