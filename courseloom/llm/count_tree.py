"""An R-tree over count vectors, which bounds the overlap of token sets (Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented by its vector of per-group counts. The
overlap of two sets is at most the sum of their element-wise minima. Each node stores the upper
corner of its points' bounding box, so the same sum bounds the overlap with any of them, and the
search prunes nodes that cannot reach the Jaccard threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from courseloom.operators.segments import (
    expand_ranges,
    offsets_to_segment_ids,
    find_run_offsets,
)

NUM_TOKEN_GROUPS = 128
FAN_OUT = 8

_PAIRS_PER_BATCH = 2_000


class Boxes(NamedTuple):
    """Bounding boxes, with points represented as zero-extent boxes.

    `low` and `high` bound three additional coordinates: a set's tile, class and size. Sets are
    compared only if they are in the same tile and in different classes.
    """

    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_points(
        cls,
        counts: np.ndarray,
        tiles: np.ndarray,
        classes: np.ndarray,
        sizes: np.ndarray,
    ) -> "Boxes":
        coordinates = np.column_stack([tiles, classes, sizes])
        return cls(counts, coordinates, coordinates)

    def take(self, indices: np.ndarray) -> "Boxes":
        return Boxes(*(field.take(indices, axis=0) for field in self))

    def parents(self) -> "Boxes":
        starts = np.arange(0, len(self.counts), FAN_OUT)
        reducers = (np.maximum, np.minimum, np.maximum)
        return Boxes(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )


def count_vectors(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the vector of per-group counts for each set of token hashes."""
    flat_idx = (
        offsets_to_segment_ids(bounds) * NUM_TOKEN_GROUPS + tokens % NUM_TOKEN_GROUPS
    )
    counts = np.bincount(flat_idx, minlength=(len(bounds) - 1) * NUM_TOKEN_GROUPS)
    return counts.astype(np.int32).reshape(-1, NUM_TOKEN_GROUPS)


class CountTree:
    """A bulk-loaded R-tree over count vectors.

    Points are sorted by tile and size, then within each slab by the sum of every other count.
    """

    def __init__(self, points: Boxes) -> None:
        tiles, _, sizes = points.low.T
        order = np.lexsort((sizes, tiles))
        slabs = (
            offsets_to_segment_ids(find_run_offsets(tiles[order]))
            + np.arange(len(order)) // FAN_OUT**2
        )
        self.order = order[np.lexsort((points.counts[order, ::2].sum(axis=1), slabs))]
        self.levels = [points.take(self.order)]
        while len(self.levels[-1].counts) > 1:
            self.levels.append(self.levels[-1].parents())

    def search(
        self, probes: Boxes, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of probe and point indices for pairs that may reach `threshold`."""
        all_probe_idx = np.arange(len(probes.counts) if len(self.order) else 0)
        stack = [(len(self.levels) - 1, all_probe_idx, np.zeros_like(all_probe_idx))]
        while stack:
            level, probe_idx, node_idx = stack.pop()
            if len(probe_idx) > _PAIRS_PER_BATCH:
                stack.append(
                    (level, probe_idx[_PAIRS_PER_BATCH:], node_idx[_PAIRS_PER_BATCH:])
                )
                probe_idx = probe_idx[:_PAIRS_PER_BATCH]
                node_idx = node_idx[:_PAIRS_PER_BATCH]
            probe_idx, node_idx = _prune_nodes(
                probes, probe_idx, self.levels[level], node_idx, threshold
            )
            if not level:
                yield probe_idx, self.order[node_idx]
            elif len(probe_idx):
                child_counts = np.minimum(
                    FAN_OUT, len(self.levels[level - 1].counts) - node_idx * FAN_OUT
                )
                child_idx = expand_ranges(node_idx * FAN_OUT, child_counts)
                stack.append((level - 1, np.repeat(probe_idx, child_counts), child_idx))


def _prune_nodes(
    probes: Boxes,
    probe_idx: np.ndarray,
    boxes: Boxes,
    node_idx: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    probe_tile, probe_class, probe_size = probes.low[probe_idx].T
    min_tile, min_class, min_size = boxes.low[node_idx].T
    max_tile, max_class, max_size = boxes.high[node_idx].T
    has_other_class = (min_class != probe_class) | (max_class != probe_class)
    eligible = np.flatnonzero(
        (min_tile <= probe_tile) & (probe_tile <= max_tile) & has_other_class
    )
    probe_idx = probe_idx[eligible]
    node_idx = node_idx[eligible]

    max_overlap = np.minimum(probes.counts[probe_idx], boxes.counts[node_idx]).sum(
        axis=1
    )
    max_overlap = np.minimum(max_overlap, max_size[eligible])
    union_size = (
        probe_size[eligible] + np.maximum(min_size[eligible], max_overlap) - max_overlap
    )
    is_candidate = (
        max_overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return probe_idx[is_candidate], node_idx[is_candidate]
