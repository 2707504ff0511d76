"""Recompression (Jeż, 2015): each round replaces runs, then pairs, of symbols with new symbols.

A new symbol's id is a hash of the symbols it replaces, and a hash of the id and the round number
determines whether it can be the left or the right half of a pair. All tasks therefore assign the
same ids to identical content without a shared dictionary, and identical passages differ only in the
symbols near their boundaries. Each symbol tracks the range of words it depends on, which determines
exactly which symbols are interior.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from courseloom.llm.arrays import combine
from courseloom.operators.segments import find_run_offsets

_OUT_OF_BOUNDS = 1 << 30


class Symbols(NamedTuple):
    """Symbol ids (`names`), lengths in words, and the first and last word each one depends on."""

    names: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))

    def first_of_previous(self) -> np.ndarray:
        return np.insert(self.first[:-1], 0, -_OUT_OF_BOUNDS)

    def last_of_next(self) -> np.ndarray:
        return np.append(self.last[1:], np.int32(_OUT_OF_BOUNDS - 1))


def window_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the longest interior symbol of each sliding window of `width` words as its anchor.

    Returns the ids of all symbols and each window's index into them. The anchor depends only on the
    window's words, so identical windows get the same id at the same offset, regardless of context.
    A window too repetitive to contain a higher-level symbol falls back to its first word.
    """
    symbols = Symbols(*map(np.concatenate, zip(*_interior_symbols(words, width))))
    ranks = (
        np.minimum(symbols.lengths, 255).astype(np.uint64) << 56
        | symbols.names >> 40 << 32
        | np.arange(len(words), len(words) + len(symbols.names), dtype=np.uint64)
    )
    max_ranks = np.arange(len(words), dtype=np.uint64)
    min_starts = np.maximum(symbols.last - width + 1, 0)
    np.maximum(
        max_ranks,
        _range_maxima(min_starts, symbols.first, ranks, len(words)),
        out=max_ranks,
    )
    return np.concatenate([words, symbols.names]), (max_ranks & 0xFFFFFFFF).astype(
        np.int64
    )


def _interior_symbols(words: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield the symbols created in each round that depend on at most `width` words."""
    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, np.ones(len(words), np.int32), positions, positions)
    yield level.take(positions[:0])
    for round_number in count(1):
        if not (level.last - level.first < width).any():
            return
        for compress in (_compress_runs, _compress_pairs):
            level, new_indices = compress(level, round_number)
            yield level.take(
                new_indices[level.last[new_indices] - level.first[new_indices] < width]
            )


def _compress_runs(level: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    """Collapse runs of equal symbols, returning the next level and the new symbols' indices.

    A run's boundaries depend on the symbols on both sides of it.
    """
    bounds = find_run_offsets(level.names)
    starts = bounds[:-1]
    run_lengths = np.diff(bounds).astype(np.int32)
    ids = level.names[starts]
    new_indices = np.flatnonzero(run_lengths > 1)
    ids[new_indices] = combine(
        combine(ids[new_indices], round_number),
        run_lengths[new_indices].astype(np.uint64),
    )
    first = level.first_of_previous()[starts]
    last = level.last_of_next()[bounds[1:] - 1]
    return Symbols(ids, level.lengths[starts] * run_lengths, first, last), new_indices


def _compress_pairs(level: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs, returning the next level and the new symbols' indices.

    Whether a left symbol merges depends on the next symbol; for a right one, on the previous.
    """
    is_left = combine(level.names, round_number).view(np.int64) < 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    ids = level.names.copy()
    lengths = level.lengths.copy()
    ids[pair_starts] = combine(ids[pair_starts], ids[pair_starts + 1])
    lengths[pair_starts] += lengths[pair_starts + 1]
    first = np.where(is_left, level.first, level.first_of_previous())
    last = np.where(is_left, level.last_of_next(), level.last)
    keep_mask = np.ones(len(ids), bool)
    keep_mask[pair_starts + 1] = False
    merged = Symbols(ids, lengths, first, last).take(np.flatnonzero(keep_mask))
    return merged, pair_starts - np.arange(len(pair_starts))


def _range_maxima(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value whose inclusive range covers each position, or 0 if there is none.

    Each range is split into two overlapping power-of-two blocks, as in a sparse table. Maxima are
    then propagated to blocks of half the size until the size is 1.
    """
    maxima = np.zeros(size, np.uint64)
    exponents = np.frexp(last - first + 1)[1] - 1
    for exponent in range(exponents.max(initial=0), -1, -1):
        block_size = 1 << exponent
        indices = np.flatnonzero(exponents == exponent)
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, first[indices], values[indices])
        np.maximum.at(maxima, last[indices] - block_size + 1, values[indices])
    return maxima
