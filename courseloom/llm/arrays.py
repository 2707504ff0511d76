"""Small NumPy helpers for 64-bit hashes, ranges and sorting."""

import numpy as np
import pyarrow as pa

from courseloom.operators.segments import to_list_array, offsets_to_segment_ids

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    hashes = left * _GOLDEN_GAMMA
    hashes ^= hashes >> 32
    hashes *= _FIRST_MULTIPLIER
    hashes += right
    hashes ^= hashes >> 29
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 32
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any [start, end) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for keys below 2**31, much faster than NumPy's stable argsort."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true values, split at segment `bounds`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mask_to_ranges(mask: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return each segment's runs of true values as (start, end) ranges relative to the segment."""
    starts, ends = find_runs(mask, bounds)
    list_offsets = np.searchsorted(starts, bounds)
    base_offsets = bounds[offsets_to_segment_ids(list_offsets)]
    ranges = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return to_list_array(list_offsets, ranges)
