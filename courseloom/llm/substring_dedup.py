"""Substring deduplication: find and remove long repeated passages using recompression.

1. Represent each word window by its anchor, the longest symbol inside it. Adjacent windows share
   an anchor, so several times fewer anchors than words are shuffled and counted.
2. Treat windows whose anchor also occurs elsewhere as duplicate candidates, and verify them with a
   128-bit fingerprint of all their words.
3. Remove the words covered by the verified windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courseloom.llm import arrays
from courseloom.llm.documents import (
    map_documents,
    deduplicate_by_id,
    write_staging_table,
    texts,
)
from courseloom.llm.packets import shard_count
from courseloom.llm.recompression import window_anchors
from courseloom.llm.repeats import Occurrences, find_repeated_keys
from courseloom.llm.words import Words
from courseloom.operators import segments

_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including overlapping ones and those within a single document. Duplicates are always
    detected against the original input.

    Returns doc_id, text (the remaining words, joined by single spaces), n_words, n_removed and
    repeats (the removed word ranges, zero-based and end-exclusive). Null text is treated as empty.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    corpus = deduplicate_by_id(texts(docs))
    num_shards = shard_count(corpus)
    repeated_anchors = write_staging_table(
        find_repeated_keys(corpus, partial(_anchor_occurrences, window), 1, num_shards),
        "shared-symbols",
    )
    candidates = corpus.join(repeated_anchors, "doc_id")
    repeated_windows = write_staging_table(
        find_repeated_keys(
            candidates, partial(_window_occurrences, window), 2, num_shards
        ),
        "repeated-windows",
    )
    annotated_docs = corpus.join(repeated_windows, "doc_id", "left")
    return map_documents(
        annotated_docs,
        lambda: partial(_remove_repeated_words, window),
        _RESULT_SCHEMA,
        carry=["repeats"],
    )


def _anchor_occurrences(width: int, rows: pa.RecordBatch) -> Occurrences:
    """Return each anchor symbol with the bit-packed start and length of its run of windows."""
    words = Words.of(rows["text"])
    symbols, anchors = window_anchors(words.hashes(), width)
    starts, doc_indices = words.window_starts(width)
    run_offsets = segments.find_run_offsets(anchors[starts])
    starts = starts[run_offsets[:-1]]
    doc_indices = doc_indices[run_offsets[:-1]]
    packed_runs = (starts - words.bounds[doc_indices]) << 32 | np.diff(run_offsets)
    return Occurrences(
        [symbols[anchors[starts]]], rows["doc_id"].to_numpy()[doc_indices], packed_runs
    )


def _window_occurrences(width: int, rows: pa.RecordBatch) -> Occurrences:
    """Return the fingerprint and start position of each window in the candidate runs."""
    words = Words.of(rows["text"])
    packed_runs, offsets = segments.flatten(rows["repeats"])
    run_lengths = packed_runs & 0xFFFFFFFF
    starts = segments.expand_ranges(packed_runs >> 32, run_lengths)
    doc_indices = np.repeat(segments.offsets_to_segment_ids(offsets), run_lengths)
    hashes = words.hashes()
    positions = words.bounds[doc_indices] + starts
    keys = [
        arrays.window_hashes(arrays.combine(hashes, seed), width)[positions]
        for seed in (1, 2)
    ]
    return Occurrences(keys, rows["doc_id"].to_numpy()[doc_indices], starts)


def _remove_repeated_words(width: int, rows: pa.RecordBatch) -> list:
    words = Words.of(rows["text"])
    starts, offsets = segments.flatten(rows["repeats"])
    positions = words.bounds[segments.offsets_to_segment_ids(offsets)] + starts
    removed_mask = arrays.ranges_to_mask(positions, positions + width, len(words))
    n_removed = segments.segment_sums(removed_mask, words.bounds)
    remaining_words = segments.to_list_array(
        segments.sizes_to_offsets(words.counts - n_removed),
        words.values.filter(~removed_mask),
    )
    text = pc.binary_join(remaining_words, b" ").cast(pa.string())
    return [
        text,
        words.counts,
        n_removed,
        arrays.mask_to_ranges(removed_mask, words.bounds),
    ]
