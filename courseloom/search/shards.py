"""Executor-side matching of one batch of searches against one shard of courses.

A search's full hit list exists only as an array within the task, which emits counts or top hits.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from courseloom.operators.segments import sizes_to_offsets
from courseloom.operators.shipping import Batches, register_pickle_by_value

register_pickle_by_value(__name__)

# Round relevance scores before comparing them so that floating-point noise does not break ties.
RELEVANCE_DECIMALS = 6

_MAX_BATCH_ROWS = 10_000
_MASK_CACHE_SIZE = 256

# (search, course row indices, relevance scores) for each search with at least one hit.
Hits = Iterator[tuple[dict, np.ndarray, np.ndarray]]


class _InvertedIndex:
    """Maps each value in a list column to the rows that contain it."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        lists = column.combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = sizes_to_offsets(np.bincount(codes)).tolist()
        self.size = len(lists)
        self.order = np.argsort(codes, kind="stable")
        self.rows = lists.value_parent_indices().to_numpy()[self.order]
        self.spans = dict(
            zip(encoded.dictionary.to_pylist(), map(slice, offsets, offsets[1:]))
        )

    def mask(self, value: str | bytes) -> np.ndarray:
        has_value = np.zeros(self.size, bool)
        has_value[self.rows[self.spans.get(value, slice(0))]] = True
        return has_value


def find_hits(courses: pa.Table, searches: pa.Table) -> Hits:
    """Match every search against the courses."""
    if not courses.num_rows or not searches.num_rows:
        return
    term_index = _InvertedIndex(courses["terms"])
    label_index = _InvertedIndex(courses["labels"])
    has_term, has_label = (
        lru_cache(_MASK_CACHE_SIZE)(index.mask) for index in (term_index, label_index)
    )
    scores = courses["scores"].combine_chunks().flatten().to_numpy()[term_index.order]
    texts = courses["text"].to_pylist()
    score_sums = np.zeros(courses.num_rows)
    unseen = np.ones(courses.num_rows, bool)

    for search in (
        row
        for batch in searches.to_batches(_MAX_BATCH_ROWS)
        for row in batch.to_pylist()
    ):
        candidate_chunks = []
        for span in filter(None, map(term_index.spans.get, search["wanted"])):
            rows = term_index.rows[span]
            candidate_chunks.append(rows[unseen[rows]])
            score_sums[rows] += scores[span]
            unseen[rows] = False
        if not candidate_chunks:
            continue
        rows = candidate_rows = np.concatenate(candidate_chunks)
        for label in search["labels"]:
            rows = rows[has_label(label)[rows]]
        for term in search["excluded"]:
            rows = rows[~has_term(term)[rows]]
        for phrase in search["phrases"]:
            rows = np.array(
                [row for row in rows.tolist() if texts[row].find(phrase) >= 0], int
            )
        if len(rows):
            yield search, rows, score_sums[rows]
        score_sums[candidate_rows], unseen[candidate_rows] = 0, True


def to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    """Convert rows to Arrow record batches of bounded size."""
    while batch := [row for _, row in zip(range(_MAX_BATCH_ROWS), rows)]:
        yield pa.record_batch([*map(list, zip(*batch))], schema=schema)


def every_match(courses: pa.Table, hits: Hits) -> Iterator[tuple]:
    """Yield (search_id, course_id, relevance) for every hit."""
    course_ids = courses["course_id"].to_pylist()
    for search, rows, relevances in hits:
        for row, relevance in zip(rows.tolist(), relevances.tolist()):
            yield search["search_id"], course_ids[row], relevance


def counts(courses: pa.Table, hits: Hits) -> Iterator[tuple]:
    """Yield (search_id, hit count) for each search."""
    return ((search["search_id"], len(rows)) for search, rows, _ in hits)


def value_counts(
    facets: Sequence[str], courses: pa.Table, hits: Hits
) -> Iterator[tuple]:
    """Yield (search_id, facet, value, hit count) for each facet value with hits."""
    encoded = {
        facet: courses[facet].combine_chunks().dictionary_encode() for facet in facets
    }
    columns = [
        (name, c.indices.to_numpy(), c.dictionary.to_pylist())
        for name, c in encoded.items()
    ]
    for search, rows, _ in hits:
        for facet, codes, values in columns:
            hit_counts = np.bincount(codes[rows])
            for code in hit_counts.nonzero()[0].tolist():
                yield search["search_id"], facet, values[code], hit_counts.item(code)


def summaries(courses: pa.Table, hits: Hits) -> Iterator[tuple]:
    """Yield (search_id, shard, depth, hit count, best relevance, k, floor) for each search.

    k is the search's `share`, capped at its hit count. The floor is the k-th highest relevance.
    """
    for search, rows, relevances in hits:
        k = min(search["share"], len(rows))
        top_scores = _round_relevances(np.partition(relevances, -k)[-k:])
        search_fields = search["search_id"], search["shard"], search["depth"]
        yield *search_fields, len(rows), top_scores.max(), k, top_scores[0]


def best_matches(courses: pa.Table, hits: Hits) -> Iterator[tuple]:
    """Yield each search's top `depth` hits that meet its `cutoff`.

    Rows have the same format as `every_match`, with relevance rounded.
    """
    tie_breakers = courses["place"].to_numpy()

    def select_top_hits() -> Hits:
        for search, rows, relevances in hits:
            relevances = _round_relevances(relevances)
            indices = np.flatnonzero(relevances >= search["cutoff"])
            indices = indices[
                np.lexsort((tie_breakers[rows[indices]], -relevances[indices]))[
                    : search["depth"]
                ]
            ]
            yield search, rows[indices], relevances[indices]

    return every_match(courses, select_top_hits())


def _round_relevances(relevances: np.ndarray) -> np.ndarray:
    return np.floor(relevances * 10**RELEVANCE_DECIMALS + 0.5) / 10**RELEVANCE_DECIMALS
