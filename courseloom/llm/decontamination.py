"""Detect benchmark contamination in training documents using a broadcast n-gram index.

The benchmark's n-grams are hashed and broadcast together with their words. Each document is
scanned once without a shuffle, and hash matches are then verified word by word. A benchmark that
exceeds the broadcast limit is split into partitions that are scanned sequentially.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.llm import arrays
from courseloom.llm.documents import map_documents, write_staging_table
from courseloom.llm.words import (
    ROW_BYTES,
    Words,
    to_binary_array,
    build_byte_mask,
    get_text_buffers,
)
from courseloom.operators import segments

# After lower-casing A-Z, words consist of ASCII digits, ASCII letters and any non-ASCII bytes.
WORD_BYTES = build_byte_mask(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)

MAX_BROADCAST_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCH_COLUMN_TYPES = {
    "n_words": "long",
    "n_hit": "long",
    "spans": _SPANS_TYPE,
    "item_ids": "array<string>",
}


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    carry: Sequence[str] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find n-grams from `benchmark_df` (item_id, text) in every document.

    An n-gram is `window` consecutive words of an item. A shorter item is a single n-gram, and an
    item without words has none. A document word matches if it is inside any n-gram occurrence.

    Returns one row per input row, including duplicates and null ids: doc_id, the `carry` columns,
    n_words, n_hit, spans (zero-based, end-exclusive ranges of matched words), item_ids (distinct,
    sorted as strings) and contaminated (at least one word, and at least `min_percent` percent of
    all words, match). Null text has no words. An item with a null id still matches but is omitted
    from item_ids. Other columns are ignored, an empty benchmark matches nothing, and empty input
    gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    carry = [
        name
        for name in carry
        if name.lower() not in (*_MATCH_COLUMN_TYPES, "contaminated", "doc_id")
    ]
    passthrough_cols = list(dict.fromkeys([*carry, "text"]))
    matches_df = docs_df.select(
        "doc_id",
        *passthrough_cols,
        F.array().cast(_SPANS_TYPE).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MATCH_COLUMN_TYPES.items()
    )
    for partition_id, partition_df in enumerate(
        _partition_benchmark(items_df, max_broadcast_bytes)
    ):
        if partition_id:
            matches_df = write_staging_table(matches_df, "benchmark-hits")
        index = docs_df.sparkSession.sparkContext.broadcast(
            _build_ngram_index(partition_df.toArrow(), window)
        )
        matches_df = map_documents(
            matches_df,
            partial(_make_scanner, index),
            schema,
            [*passthrough_cols, "spans", "item_ids"],
        )

    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    return matches_df.select(
        "doc_id", *carry, *_MATCH_COLUMN_TYPES, is_contaminated.alias("contaminated")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    carry: Sequence[str] = ("text",),
    **options: int,
) -> DataFrame:
    """Return the doc_id and `carry` columns of rows not flagged by `find_contamination`."""
    matches_df = find_contamination(docs_df, benchmark_df, carry=carry, **options)
    return matches_df.filter(~F.col("contaminated")).drop(
        *_MATCH_COLUMN_TYPES, "contaminated"
    )


def remove_benchmark_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Return each row's doc_id, n_hit and text, with matched spans removed from the text.

    Each span runs from the start of its first word to the end of its last word.
    """
    matches_df = find_contamination(docs_df, benchmark_df, carry=["text"], **options)
    return map_documents(
        matches_df, lambda: _remove_spans, "text string", ["n_hit", "spans"]
    ).drop("spans")


def _partition_benchmark(
    items_df: DataFrame, max_bytes: int, seed: int = 0
) -> Iterator[DataFrame]:
    """Hash-partition the distinct items until each partition fits `max_bytes` or has one item."""
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + ROW_BYTES
    num_items, total_bytes = (
        items_df.distinct().agg(F.count("*"), F.sum(item_bytes)).first()
    )
    if num_items <= 1 or total_bytes <= max_bytes:
        if num_items or not seed:
            yield items_df.distinct()
        return
    num_partitions = total_bytes // max_bytes + 1
    partition_id = F.pmod(
        F.xxhash64("item_id", "text", F.lit(seed)), F.lit(num_partitions)
    )
    for i in range(num_partitions):
        yield from _partition_benchmark(
            items_df.filter(partition_id == i), max_bytes, seed + 1
        )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), WORD_BYTES)


def _build_ngram_index(items: pa.Table, window: int) -> dict:
    """Dictionary-encode the items' words and index n-gram hashes, starts and items by width."""
    words = _tokenize(items["text"].combine_chunks())
    dict_encoded = words.values.dictionary_encode()
    word_ids = dict_encoded.indices.to_numpy().astype(np.uint64) + 1
    widths = np.minimum(words.counts, window)
    ngrams_by_width = {}
    for width in np.unique(widths[widths > 0]).tolist():
        starts, item_idx = words.window_starts(width)
        matches_width = widths[item_idx] == width
        starts = starts[matches_width]
        item_idx = item_idx[matches_width]
        hashes = arrays.window_hashes(word_ids, width)[starts]
        order = np.lexsort((item_idx, hashes))
        hashes = hashes[order]
        starts = starts[order]
        item_idx = item_idx[order]
        is_new_ngram = ~_windows_equal(
            word_ids, starts[1:], word_ids, starts[:-1], width
        )
        first_idx = np.flatnonzero(np.concatenate([[True], is_new_ngram]))
        ngrams_by_width[width] = (
            hashes[first_idx],
            starts[first_idx],
            np.append(first_idx, len(item_idx)),
            item_idx,
        )
    return {
        "vocabulary": dict_encoded.dictionary,
        "numbers": word_ids,
        "windows": ngrams_by_width,
        "item_ids": items["item_id"].to_pylist(),
    }


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(width):
        is_equal &= left[left_starts + offset] == right[right_starts + offset]
    return is_equal


def _make_scanner(index: Broadcast):
    return partial(_scan, index.value)


def _scan(index: dict, rows: pa.RecordBatch) -> list:
    """Merge the matches from one benchmark partition into the accumulated spans and item ids."""
    words = _tokenize(rows["text"])
    vocab_idx = pc.index_in(words.values, index["vocabulary"]).fill_null(-1).to_numpy()
    word_ids = (vocab_idx + 1).astype(np.uint64)
    hit_mask = arrays.ranges_to_mask(*_span_bounds(rows["spans"], words), len(words))
    item_ids = [set(ids) for ids in rows["item_ids"].to_pylist()]

    for width, (hashes, benchmark_starts, item_bounds, item_idx) in index[
        "windows"
    ].items():
        starts, row_idx = words.window_starts(width)
        probe_hashes = arrays.window_hashes(word_ids, width)[starts]
        first_idx = np.searchsorted(hashes, probe_hashes)
        candidates = np.flatnonzero(hashes.take(first_idx, mode="clip") == probe_hashes)
        match_counts = (
            np.searchsorted(hashes, probe_hashes[candidates], "right")
            - first_idx[candidates]
        )
        probe_idx = np.repeat(candidates, match_counts)
        ngram_idx = segments.expand_ranges(first_idx[candidates], match_counts)
        is_match = _windows_equal(
            word_ids,
            starts[probe_idx],
            index["numbers"],
            benchmark_starts[ngram_idx],
            width,
        )
        probe_idx = probe_idx[is_match]
        ngram_idx = ngram_idx[is_match]
        hit_mask |= arrays.ranges_to_mask(
            starts[probe_idx], starts[probe_idx] + width, len(words)
        )
        for row, ngram in set(zip(row_idx[probe_idx].tolist(), ngram_idx.tolist())):
            matched_items = item_idx[item_bounds[ngram] : item_bounds[ngram + 1]]
            item_ids[row].update(index["item_ids"][item] for item in matched_items)

    sorted_item_ids = pa.array(
        [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
    )
    n_hit = segments.segment_sums(hit_mask, words.bounds)
    return [
        words.counts,
        n_hit,
        arrays.mask_to_ranges(hit_mask, words.bounds),
        sorted_item_ids,
    ]


def _span_bounds(spans: pa.ListArray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Convert document-relative spans to start and end word offsets within the batch."""
    base_offsets = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
    starts, ends = spans.flatten().flatten()
    return base_offsets + starts.to_numpy(), base_offsets + ends.to_numpy()


def _remove_spans(rows: pa.RecordBatch) -> list:
    words = _tokenize(rows["text"])
    data, bounds = get_text_buffers(rows["text"])
    starts, ends = _span_bounds(rows["spans"], words)
    byte_ends = (words.byte_starts + words.lengths)[ends - 1]
    keep_mask = ~arrays.ranges_to_mask(words.byte_starts[starts], byte_ends, len(data))
    sizes = segments.segment_sums(keep_mask, bounds)
    return [
        to_binary_array(data[keep_mask], segments.sizes_to_offsets(sizes)).cast(
            pa.string()
        )
    ]
