"""An n-gram language model with Katz backoff (Katz, 1987), trained and stored with Spark.

    P(w | h) = discounted(count(h w)) / count(h)     if `h w` was seen
             = backoff(h) * P(w | h without its first word)     otherwise

Unigrams back off to a single unknown token, which receives all of their discounted probability
mass. Each backoff weight normalizes the distribution for its context to sum to exactly 1.

Counts are stored in packet tables, partitioned as in Brants et al. (2007): an n-gram is sharded by
its last word, or by its last two if the last word is frequent. This avoids hot keys and ensures
that its backoff n-gram is either in the same shard or a frequent word, whose count is broadcast.
Each n-gram is represented as a matrix column, last word first.

Only unigrams and the highest-order n-grams are stored. Each shard aggregates intermediate orders
from the highest, and backoff weights are computed from all counts for the contexts a text needs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from courseloom.llm import arrays, packets
from courseloom.llm.documents import (
    deduplicate_by_id,
    write_staging_table,
    staging,
    texts,
)
from courseloom.llm.words import Words, split_text_batches
from courseloom.operators import segments
from courseloom.operators.shipping import Batches
from courseloom.sources.scratch import MAX_BUCKETS, materialize_bucketed

# The most frequent words get short codes, which compress well; other words are encoded as hashes.
# This limit caps the broadcast size (20 bytes per word) and does not affect any probability.
MAX_FREQUENT_WORDS = 1 << 20

# Discounts used where Good-Turing does not apply, so every context reserves mass for backoff.
RELIABLE_DISCOUNT = 0.01
FALLBACK_DISCOUNT = 0.5

_BEGIN, _END, _FIRST_CODE = 0, 1, 2
_HASHED_FLAG = np.uint64(1 << 63)
_EXACT_COUNT_LIMIT = 64
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_BLOCKS_SCHEMA = "shard long, doc_ids array<long>, sizes array<long>, codes binary"
_COUNTED_BLOCKS_SCHEMA = (
    f"shard long, texts array<struct<{_SCORES_SCHEMA}>>, misses array<binary>"
)


def good_turing_discounts(
    count_of_counts: dict[int, int], max_count: int
) -> np.ndarray:
    """Return the absolute discounts for counts 0 to `max_count`, then one for all higher counts."""
    frequencies = np.array(
        [count_of_counts.get(count, 0) for count in range(1, max_count + 2)], float
    )
    counts = np.arange(1, max_count + 1)
    with np.errstate(all="ignore"):
        correction = (max_count + 1) * frequencies[-1] / frequencies[0]
        ratios = (
            (counts + 1) * frequencies[1:] / (counts * frequencies[:-1]) - correction
        ) / (1 - correction)
    is_valid = (ratios > 1e-6) & (ratios < 1 - 1e-6) & (correction < 1)
    discounts = np.where(is_valid, counts * (1 - ratios), FALLBACK_DISCOUNT)
    return np.array([0, *discounts, RELIABLE_DISCOUNT])


@dataclass(frozen=True)
class ModelSummary:
    """Bounded-size model state that is sent to every task."""

    order: int
    shards: int
    frequent: Broadcast
    documents: int = 0
    tokens: int = 0
    vocabulary: int = 0
    unknown_probability: float = 1.0
    discounts: tuple[np.ndarray, ...] = ()

    @property
    def route(self) -> packets.ShuffleRoute:
        return packets.ShuffleRoute(self.shards)

    @property
    def buckets(self) -> int:
        return min(self.shards, MAX_BUCKETS)

    def discount(self, length: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[length - 1].take(counts, mode="clip")

    def encode(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return token codes and text offsets. Each text is left-padded and gets one end token."""
        words = Words.of(pc.ascii_lower(batch["text"]))
        unique_codes, inverse = words.distinct_hashes()
        unique_codes |= _HASHED_FLAG
        hashes, short_codes, _ = self.frequent.value
        if len(hashes):
            indices = np.minimum(np.searchsorted(hashes, unique_codes), len(hashes) - 1)
            unique_codes = np.where(
                hashes[indices] == unique_codes, short_codes[indices], unique_codes
            )
        offsets = segments.sizes_to_offsets(words.counts + self.order)
        codes = np.full(offsets[-1], _BEGIN, np.uint64)
        codes[segments.expand_ranges(offsets[:-1] + self.order - 1, words.counts)] = (
            unique_codes[inverse]
        )
        codes[offsets[1:] - 1] = _END
        return codes, offsets

    def homes(self, ngrams: np.ndarray) -> np.ndarray:
        previous_words = (
            np.where(ngrams[0] < _HASHED_FLAG, ngrams[1], 0) if len(ngrams) > 1 else 0
        )
        return packets.assign_shards(
            arrays.combine(ngrams[0], previous_words), self.shards
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. Part n of `tables` holds n-gram counts, for n = 1 and the highest order."""

    summary: ModelSummary
    tables: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory. Until saved, it is backed only by scratch tables."""
        hashes, codes, counts = self.summary.frequent.value
        fields = vars(self.summary) | {
            "frequent": [hashes.view(np.int64), codes.astype(np.int64), counts],
            "discounts": list(self.summary.discounts),
        }
        self.tables.write.parquet(f"{path}/tables")
        summary = self.tables.sparkSession.createDataFrame(
            pa.Table.from_pylist([fields])
        )
        summary.write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written to `path` by `save`."""
        fields = spark.read.parquet(f"{path}/summary").first().asDict()
        hashes, codes, counts = (
            np.array(part, np.int64) for part in fields["frequent"]
        )
        frequent = hashes.view(np.uint64), codes.astype(np.uint32), counts
        fields["frequent"] = spark.sparkContext.broadcast(frequent)
        fields["discounts"] = tuple(map(np.array, fields["discounts"]))
        return cls(ModelSummary(**fields), spark.read.parquet(f"{path}/tables"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's words, with A-Z lowercased, followed by one end token.

        Returns doc_id, n_tokens, n_known (tokens seen in training), score (the log10 probability
        of the text) and base_score (the same under an add-one smoothed unigram model). A null or
        empty text is scored as just the end token. Duplicate rows and rows with a null id are
        scored normally, other columns are ignored, and empty input produces an empty result.

        Each block of texts first looks up its n-gram counts, then the contexts it must back off
        from. Requests are deduplicated per block, so frequent keys do not create hot shards.
        """
        summary = self.summary
        tables = self.tables.groupBy("shard")
        encoded = texts(docs).mapInArrow(
            partial(_encode_blocks, summary), _BLOCKS_SCHEMA
        )
        blocks = _write_bucketed_by_shard(encoded, "blocks", summary)
        way_back = packets.ShuffleRoute(blocks.count())

        def run_lookup(
            blocks: DataFrame,
            request_fn: Callable,
            sources: GroupedData,
            lookup_fn: Callable,
        ) -> GroupedData:
            requests = blocks.mapInArrow(
                partial(request_fn, summary), packets.PACKET_SCHEMA
            )
            cogrouped = _group_by_shard(
                summary.route.deliver(requests), summary
            ).cogroup(sources)
            responses = cogrouped.applyInArrow(
                partial(lookup_fn, summary, way_back), packets.PACKET_SCHEMA
            )
            return _group_by_shard(way_back.deliver(responses), summary)

        def compute_context_sums(shard: pa.Table) -> pa.Table:
            return _context_sums(summary, shard)

        counts = run_lookup(blocks, _request_counts, tables, _lookup_counts)
        blocks = blocks.toDF(*blocks.columns).groupBy("shard").cogroup(counts)
        blocks = blocks.applyInArrow(
            partial(_score_counts, summary), _COUNTED_BLOCKS_SCHEMA
        )
        blocks = _write_bucketed_by_shard(blocks, "counted-blocks", summary)
        if summary.order == 1:
            return blocks.select(F.inline("texts"))

        sums = summary.route.deliver(
            tables.applyInArrow(compute_context_sums, packets.PACKET_SCHEMA)
        )
        sums = run_lookup(
            blocks, _request_contexts, _group_by_shard(sums, summary), _lookup_contexts
        )
        blocks = blocks.toDF(*blocks.columns).groupBy("shard").cogroup(sums)
        return write_staging_table(
            blocks.applyInArrow(partial(_add_backoff_weights, summary), _SCORES_SCHEMA),
            "scores",
        )


def fit_katz(
    docs: DataFrame,
    order: int = 3,
    max_discounted: int = 5,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> KatzModel:
    """Fit a model by counting all n-grams of up to `order` tokens, without pruning.

    Counts up to `max_discounted` get Good-Turing discounts. Null text is treated as empty. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored. A model
    fitted on empty input has only the unknown token and assigns probability 1 to every text.
    """
    if order < 1 or not 0 < max_discounted < _EXACT_COUNT_LIMIT - 1:
        raise ValueError(
            f"order must be positive and max_discounted 1 to {_EXACT_COUNT_LIMIT - 2}."
        )
    sc = docs.sparkSession.sparkContext
    corpus = deduplicate_by_id(texts(docs))
    summary = ModelSummary(
        order, packets.shard_count(corpus), sc.broadcast(([], [], []))
    )

    tables = _count_ngrams(corpus, summary, 1)
    histogram = _count_histogram(tables)
    frequent = _select_frequent_words(tables, histogram, max_frequent_words)
    summary = replace(
        summary, frequent=sc.broadcast(frequent), documents=frequent[2][_END]
    )
    if order > 1:
        tables = _count_ngrams(corpus, summary, order, words=tables)
        histogram = _count_histogram(tables)

    count_of_counts = [
        {row.least: row.grams for row in histogram if row.part == length}
        for length in range(1, order + 1)
    ]
    summary = replace(
        summary,
        tokens=sum(row.tokens for row in histogram if row.part == 1),
        vocabulary=sum(count_of_counts[0].values()),
        discounts=tuple(
            good_turing_discounts(bins, max_discounted) for bins in count_of_counts
        ),
    )
    if summary.tokens:
        total_discount = sum(
            num_ngrams * summary.discount(1, count)
            for count, num_ngrams in sorted(count_of_counts[0].items())
        )
        summary = replace(summary, unknown_probability=total_discount / summary.tokens)
    return KatzModel(summary, tables)


def _group_by_shard(df: DataFrame, summary: ModelSummary) -> GroupedData:
    return df.repartition(summary.buckets, "shard").groupBy("shard")


def _write_bucketed_by_shard(
    df: DataFrame, name: str, summary: ModelSummary
) -> DataFrame:
    """Write `df` bucketed by shard, so cogrouping it with packets shuffles only the packets."""
    with staging(df.sparkSession):
        return materialize_bucketed(df, name, summary.buckets, "shard")


def _unique_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, ordered by last word, and the inverse indices."""
    ngrams, inverse = packets.distinct(ngrams)
    sort_indices = arrays.stable_argsort(np.minimum(ngrams[0], 1 << 30))
    ranks = np.empty_like(sort_indices)
    ranks[sort_indices] = np.arange(len(sort_indices))
    return ngrams.take(sort_indices, axis=1), ranks[inverse]


def _extract_ngrams(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the index of the n-gram ending at each position."""
    return _unique_ngrams(np.stack([np.roll(codes, lag) for lag in range(length)]))


def _count_ngrams(
    corpus: DataFrame,
    summary: ModelSummary,
    length: int,
    words: DataFrame | None = None,
) -> DataFrame:
    """Count n-grams of the given length and union them with any unigram counts in `words`."""

    def count_blocks(batches: Batches) -> Batches:
        for block in split_text_batches(batches, packets.BLOCK_BYTES):
            ngrams, inverse = _extract_ngrams(summary.encode(block)[0], length)
            counts = np.bincount(inverse).astype(np.uint64)
            entries = np.vstack([ngrams, counts]).compress(ngrams[0] != _BEGIN, axis=1)
            yield from summary.route.send(
                entries, summary.homes(entries[:-1]), length
            ).to_batches()

    def merge_counts(key: tuple, shard: pa.Table) -> pa.Table:
        parts = []
        for part in shard["part"].unique().to_pylist():
            entries = packets.gather(shard, part + 1, part)
            ngrams, inverse = packets.distinct(entries[:-1])
            counts = np.bincount(inverse, entries[-1]).astype(np.uint64)
            entries = np.vstack([ngrams, counts]).take(np.argsort(ngrams[0]), axis=1)
            parts.append(
                packets.build_packet_table(
                    [key[0].as_py()], part, [packets.pack(entries)]
                )
            )
        return pa.concat_tables(parts)

    counts = summary.route.deliver(
        corpus.mapInArrow(count_blocks, packets.PACKET_SCHEMA)
    )
    counts = _group_by_shard(counts if words is None else counts.union(words), summary)
    return _write_bucketed_by_shard(
        counts.applyInArrow(merge_counts, packets.PACKET_SCHEMA), "counts", summary
    )


def _iter_ngram_orders(entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a shard's stored n-grams and counts, then each lower order down to bigrams."""
    ngrams = entries[:-1]
    counts = entries[-1].view(np.int64)
    yield ngrams, counts
    while len(ngrams) > 2:
        ngrams, inverse = packets.distinct(ngrams[:-1])
        counts = np.bincount(inverse, counts).astype(np.int64)
        yield ngrams, counts


def _count_histogram(counts: DataFrame) -> list:
    """Collect `grams` and `tokens` totals per part and count bin; `least` is the bin's lower bound.

    Small counts get their own bins and larger ones use power-of-two bins to keep the result small.
    """

    def bin_counts(batches: Batches) -> Batches:
        unpacked = (packets.unpack(row["packet"]) for row in packets.iter_rows(batches))
        for ngrams, ngram_counts in (
            level for entries in unpacked for level in _iter_ngram_orders(entries)
        ):
            values, num_ngrams = np.unique(ngram_counts, return_counts=True)
            lower_bounds = np.where(
                values < _EXACT_COUNT_LIMIT,
                values,
                1 << np.log2(values).astype(np.int64),
            )
            part = np.full(len(values), len(ngrams))
            yield pa.record_batch(
                [part, lower_bounds, num_ngrams, num_ngrams * values], columns
            )

    columns = ["part", "least", "grams", "tokens"]
    bins = counts.mapInArrow(bin_counts, ", ".join(f"{name} long" for name in columns))
    sums = (F.sum(name).alias(name) for name in columns[2:])
    return bins.groupBy(*columns[:2]).agg(*sums).collect()


def _select_frequent_words(
    counts: DataFrame, histogram: list, limit: int
) -> tuple[np.ndarray, ...]:
    """Return sorted hashes and codes for up to `limit` frequent words, and the count per code."""
    bins = sorted(((row.least, row.grams) for row in histogram), reverse=True)
    num_selected_bins = np.searchsorted(
        np.cumsum([num_words for _, num_words in bins]), limit, "right"
    )
    min_count = (
        bins[num_selected_bins - 1][0] if num_selected_bins else np.iinfo(np.int64).max
    )

    def filter_frequent(batches: Batches) -> Batches:
        for row in packets.iter_rows(batches):
            entries = packets.unpack(row["packet"])
            selected = entries.compress(
                (entries[1] >= min_count) | (entries[0] == _END), axis=1
            )
            yield from packets.scatter(
                selected, np.zeros(selected.shape[1], int)
            ).to_batches()

    hashes, word_counts = packets.gather(
        counts.mapInArrow(filter_frequent, packets.PACKET_SCHEMA).toArrow(), 2
    )
    num_documents = int(word_counts[hashes == _END].sum())
    word_indices = np.argsort(hashes)[np.sort(hashes) != _END]
    hashes = hashes[word_indices]
    word_counts = word_counts[word_indices].astype(np.int64)
    by_count = np.argsort(-word_counts, kind="stable")
    codes = (np.argsort(by_count) + _FIRST_CODE).astype(np.uint32)
    return (
        hashes,
        codes,
        np.concatenate([[num_documents] * _FIRST_CODE, word_counts[by_count]]),
    )


def _resolve_word_counts(
    summary: ModelSummary, words: np.ndarray, stored_counts: np.ndarray
) -> np.ndarray:
    """Return broadcast counts for frequent words and `stored_counts` for all others."""
    counts = summary.frequent.value[2]
    return np.where(
        words < _HASHED_FLAG,
        counts.take(words.view(np.int64), mode="clip"),
        stored_counts,
    )


def _context_sums(summary: ModelSummary, tables: pa.Table) -> pa.Table:
    """Compute a shard's integer partial sums for the backoff weight of each context.

    N-grams are binned by their count and their backoff n-gram's count, both capped where discounts
    become constant. Each entry holds a context, a bin, the number of n-grams in the bin, and the
    sum of their lower-order counts in excess of the cap.
    """
    entries = packets.gather(tables, summary.order + 1, summary.order)
    ngrams = entries[:-1]
    counts = entries[-1].view(np.int64)
    unigrams = packets.gather(tables, 2, 1)
    count_cap = len(summary.discounts[0]) - 1
    parts = []
    for length in range(summary.order - 1, 0, -1):
        lower_ngrams, inverse = packets.distinct(ngrams[:-1])
        if length > 1:
            totals = np.bincount(inverse, counts).astype(np.int64)
        else:
            stored_counts = np.append(unigrams[1].view(np.int64), 0)[
                packets.find(lower_ngrams, unigrams[:1])
            ]
            totals = _resolve_word_counts(summary, lower_ngrams[0], stored_counts)
        lower_counts = totals[inverse]
        bin_ids = np.minimum(counts, count_cap) * (count_cap + 1) + np.minimum(
            lower_counts, count_cap
        )
        keys, inverse = _unique_ngrams(np.vstack([ngrams[1:], bin_ids.view(np.uint64)]))
        sums = np.bincount(inverse), np.bincount(
            inverse, np.maximum(lower_counts - count_cap, 0)
        )
        entries = np.vstack([keys, *(values.astype(np.uint64) for values in sums)])
        parts.append(summary.route.send(entries, summary.homes(keys[:-1]), length))
        ngrams, counts = lower_ngrams, totals
    return pa.concat_tables(parts)


def _encode_blocks(summary: ModelSummary, batches: Batches) -> Batches:
    """Yield one row per block of encoded texts, with `shard` as its response routing key."""
    partition_id = TaskContext.get().partitionId()
    for block_index, batch in enumerate(
        split_text_batches(batches, packets.BLOCK_BYTES)
    ):
        codes, offsets = summary.encode(batch)
        block_offsets = np.array([0, batch.num_rows])
        yield pa.record_batch(
            {
                "shard": pa.array([partition_id << 32 | block_index], pa.int64()),
                "doc_ids": segments.to_list_array(block_offsets, batch["doc_id"]),
                "sizes": segments.to_list_array(block_offsets, np.diff(offsets)),
                "codes": pa.array(
                    [packets.pack(np.stack([np.zeros_like(codes), codes]))]
                ),
            }
        )


def _build_requests(
    summary: ModelSummary, ngrams: np.ndarray, block: int
) -> list[pa.RecordBatch]:
    """Build (n-gram, request id, block) requests, with ids in shard order to compress well."""
    shard_ids = summary.homes(ngrams)
    request_ids = np.empty(len(shard_ids), np.uint64)
    request_ids[arrays.stable_argsort(shard_ids)] = np.arange(len(shard_ids))
    requests = np.vstack([ngrams, request_ids, np.full_like(request_ids, block)])
    return summary.route.send(requests, shard_ids, len(ngrams)).to_batches()


def _collect_responses(
    summary: ModelSummary, ngrams: np.ndarray, answers: pa.Table, num_fields: int
) -> np.ndarray:
    """Return the response fields for a block's requests, aligned with `ngrams`."""
    responses = packets.gather(answers, num_fields + 1, len(ngrams))
    indices = np.empty(ngrams.shape[1], np.int64)
    indices[arrays.stable_argsort(summary.homes(ngrams))[responses[0]]] = np.arange(
        len(indices)
    )
    return responses[1:].take(indices, axis=1)


def _request_counts(summary: ModelSummary, batches: Batches) -> Batches:
    for block in packets.iter_rows(batches):
        ngrams, _ = _extract_ngrams(packets.unpack(block["codes"])[1], summary.order)
        yield from _build_requests(summary, ngrams, block["shard"])


def _lookup_counts(
    summary: ModelSummary,
    way_back: packets.ShuffleRoute,
    questions: pa.Table,
    tables: pa.Table,
) -> pa.Table:
    """Respond to each request with its id and the stored counts of the n-gram's suffixes."""
    requests = packets.gather(questions, summary.order + 2, summary.order)
    responses = np.empty((summary.order + 1, requests.shape[1]), np.uint64)
    responses[0] = requests[-2]
    for part in {1, summary.order}:
        for ngrams, counts in _iter_ngram_orders(
            packets.gather(tables, part + 1, part)
        ):
            responses[len(ngrams)] = np.append(counts, 0)[
                packets.find(requests[: len(ngrams)], ngrams)
            ]
    return way_back.send(responses, requests[-1].view(np.int64), summary.order)


def _score_counts(
    summary: ModelSummary, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Score a block's `texts` without backoff weights and record its `misses` by context length.

    A miss occurs when a context was seen in training but never followed by the next token. It
    stores the text index, the context, its count, and its count without the first word.
    """
    codes = packets.unpack(block["codes"][0].as_py())[1]
    offsets = segments.sizes_to_offsets(block["sizes"][0].values.to_numpy())
    ngrams, inverse = _extract_ngrams(codes, summary.order)
    suffix_counts = _collect_responses(summary, ngrams, answers, summary.order).view(
        np.int64
    )
    suffix_counts[0] = _resolve_word_counts(summary, ngrams[0], suffix_counts[0])
    # Padding is counted once per document, and the empty n-gram once per token.
    suffix_counts[:, ngrams[0] == _BEGIN] = summary.documents
    counts = [
        np.broadcast_to(summary.tokens, len(codes)),
        *suffix_counts.take(inverse, axis=1),
    ]

    unscored = token_positions = np.flatnonzero(codes != _BEGIN)
    scores, misses = np.zeros(len(codes)), []
    for length in range(summary.order, 0, -1):
        seen = counts[length][unscored] > 0
        hits, unscored = unscored[seen], unscored[~seen]
        discounted_counts = counts[length][hits] - summary.discount(
            length, counts[length][hits]
        )
        scores[hits] = np.log10(discounted_counts / counts[length - 1][hits - 1])
        if length > 1:
            context_ends = unscored[counts[length - 1][unscored - 1] > 0] - 1
            context = (codes[context_ends - lag] for lag in range(length - 1))
            context_counts = (
                counts[length - 1][context_ends],
                counts[length - 2][context_ends],
            )
            fields = (
                np.searchsorted(offsets, context_ends, "right") - 1,
                *context,
                *context_counts,
            )
            misses.insert(
                0, packets.pack(np.stack([field.view(np.uint64) for field in fields]))
            )
    scores[unscored] = np.log10(summary.unknown_probability)

    sum_per_text = partial(
        segments.segment_sums, bounds=np.searchsorted(token_positions, offsets)
    )
    word_counts = counts[1][token_positions]
    smoothed_probs = (word_counts + 1) / (summary.tokens + summary.vocabulary + 1)
    scored = pa.record_batch(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": np.diff(offsets) - summary.order + 1,
            "n_known": sum_per_text(word_counts > 0),
            "base_score": sum_per_text(np.log10(smoothed_probs)),
            "score": sum_per_text(scores[token_positions]),
        }
    )
    scored_texts = segments.to_list_array(
        np.array([0, scored.num_rows]), scored.to_struct_array()
    )
    misses = pa.array([misses], pa.list_(pa.binary()))
    return pa.table({"shard": block["shard"], "texts": scored_texts, "misses": misses})


def _request_contexts(summary: ModelSummary, batches: Batches) -> Batches:
    for block in packets.iter_rows(batch.drop_columns("texts") for batch in batches):
        for misses in map(packets.unpack, block["misses"]):
            yield from _build_requests(
                summary, _unique_ngrams(misses[1:-2])[0], block["shard"]
            )


def _lookup_contexts(
    summary: ModelSummary,
    way_back: packets.ShuffleRoute,
    questions: pa.Table,
    sums: pa.Table,
) -> pa.Table:
    """Sum the n-gram discounts and the discounted lower-order counts for each requested context."""
    num_bins = len(summary.discounts[0])
    responses = []
    for length in range(1, summary.order):
        requests = packets.gather(questions, length + 2, length)
        contexts, inverse = packets.distinct(requests[:length])
        entries, num_contexts = (
            packets.gather(sums, length + 3, length),
            contexts.shape[1],
        )
        indices = packets.find(entries[:length], contexts)
        bin_ids, num_ngrams, excess_counts = (
            entries[length:].compress(indices >= 0, axis=1).view(np.int64)
        )
        indices = indices[indices >= 0]
        histogram, lower_histogram = (
            np.bincount(
                indices * num_bins + counts, num_ngrams, num_contexts * num_bins
            ).reshape(num_contexts, num_bins)
            for counts in np.divmod(bin_ids, num_bins)
        )
        total_discount = (histogram * summary.discounts[length]).sum(axis=1)
        lower_total = (
            lower_histogram * (np.arange(num_bins) - summary.discounts[length - 1])
        ).sum(axis=1)
        payload = np.stack(
            [
                total_discount,
                lower_total + np.bincount(indices, excess_counts, num_contexts),
            ]
        ).view(np.uint64)
        payload = np.vstack([requests[-2], payload.take(inverse, axis=1)])
        responses.append(way_back.send(payload, requests[-1].view(np.int64), length))
    return pa.concat_tables(responses)


def _add_backoff_weights(
    summary: ModelSummary, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Add each miss's log10 backoff weight: reserved mass over unseen words' lower-order mass."""
    scored = pa.Table.from_struct_array(block["texts"][0].values)
    scores = scored["score"].to_numpy()
    for misses in map(packets.unpack, block["misses"][0].as_py()):
        contexts, inverse = _unique_ngrams(misses[1:-2])
        context_stats = _collect_responses(summary, contexts, answers, 2).view(
            np.float64
        )
        total_discount, lower_total = context_stats.take(inverse, axis=1)
        weights = np.log10(total_discount / misses[-2] / (1 - lower_total / misses[-1]))
        scores = scores + np.bincount(misses[0].view(np.int64), weights, len(scores))
    return scored.drop_columns("score").append_column("score", pa.array(scores))
