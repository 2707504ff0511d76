"""Byte-level BPE implemented as recursive DuckDB queries in each Spark task, without a shuffle.

Each task splits its texts into words and encodes each distinct word once. The words' bytes are
expanded into (token, position) rows. Each recursive step joins adjacent tokens to the merge table
and merges the leftmost lowest-ranked pair in every word, until no mergeable pairs remain. Decoding
joins ids to the vocabulary and concatenates their bytes with an ordered aggregate.
"""

import base64
import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.llm.documents import map_documents
from courseloom.llm.words import (
    NON_WHITESPACE_MASK,
    to_binary_array,
    build_byte_mask,
    get_text_buffers,
)
from courseloom.operators import segments
from courseloom.operators.shipping import Batches

# The pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query takes one step per merge, so its cost is quadratic in word length. Longer
# words use a heap-based encoder that applies the same merges in the same order.
MAX_RECURSIVE_BYTES = 256

# These bytes never begin a whitespace character, so under SPLIT_PATTERN a space followed by one
# always starts a word. Texts are split there, and the regex runs once per distinct chunk.
_NEVER_SPACE = NON_WHITESPACE_MASK & ~build_byte_mask(b"\xc2\xe1\xe2\xe3")

_ROWS_PER_QUERY = 200_000
_MAX_REMEMBERED_WORDS = 1_000_000

# Each row holds a token, its position in the word and the next token. `merge` packs the word's next
# merge: the rank (also the new token's id) in the high bits and the position in the low bits.
MERGE_WORDS_SQL = """
WITH RECURSIVE state(word, position, token, next, done) AS (
    SELECT word, position, token, next, false FROM word_bytes
    UNION ALL (
        WITH open AS (SELECT * FROM state WHERE NOT done),
        best AS (
            SELECT word, min(merges.rank::BIGINT << 16 | position) AS merge
            FROM open JOIN merges ON merges.pair = (token::BIGINT << 32 | next)
            GROUP BY word
        ),
        marked AS (
            SELECT open.*, (merge >> 16)::INTEGER AS merged, (merge & 65535)::INTEGER AS place
            FROM open LEFT JOIN best USING (word)
        )
        SELECT
            word,
            CASE WHEN position > place THEN position - 1 ELSE position END,
            CASE WHEN position = place + 1 THEN merged ELSE token END,
            CASE WHEN position = place - 1 THEN merged ELSE next END,
            place IS NULL
        FROM marked
        WHERE position IS DISTINCT FROM place
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, position
"""

DECODE_IDS_SQL = """
SELECT text, unhex(string_agg(vocabulary.hex, '' ORDER BY position)) AS bytes, count(*) AS known
FROM token_ids JOIN vocabulary USING (id)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks (also used as token ids), plus the split pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merges(self) -> pa.Table:
        """Build the merge table: each `pair` of ids that concatenates to a token, and its `rank`."""
        ranks = self.ranks
        rank_by_pair = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        pairs = pa.array(list(rank_by_pair), pa.int64())
        pair_ranks = pa.array(rank_by_pair.values(), pa.int32())
        return pa.table({"pair": pairs, "rank": pair_ranks})


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str] = (),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row and return its doc_id, `carry` columns and token `ids`.

    There is no special-token handling. With `round_trip`, the same task also decodes the ids into
    the binary column `decoded`. Null or empty text produces no ids. Duplicate rows and rows with a
    null id are encoded normally, other columns are ignored, and empty input gives an empty result.
    """
    schema = "ids array<int>" + (", decoded binary" if round_trip else "")
    encoder_factory = partial(
        _make_encoder, _broadcast_vocabulary(docs_df, vocabulary), round_trip
    )
    return map_documents(docs_df, encoder_factory, schema, carry, slice_bytes=2 << 20)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` and return its doc_id and the binary column `decoded`.

    Null or empty ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    vocab_broadcast = _broadcast_vocabulary(encoded_df, vocabulary)

    def decode_partition(batches: Batches) -> Batches:
        codec = _Codec(*vocab_broadcast.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["ids"])}
            )

    input_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return input_df.mapInArrow(decode_partition, "doc_id long, decoded binary")


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    codec_args = vocabulary.ranks, vocabulary.merges(), vocabulary.pattern
    return df.sparkSession.sparkContext.broadcast(codec_args)


def _make_encoder(shared: Broadcast, round_trip: bool):
    codec = _Codec(*shared.value)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = codec.encode(batch["text"])
        return [ids, codec.decode(ids)] if round_trip else [ids]

    return encode_batch


def _split_into_batches(values: pa.Array, sizes: np.ndarray) -> list[pa.Array]:
    """Split `values` into memory-bounded batches; `sizes` gives each value's expanded row count."""
    bounds = segments.find_run_offsets(
        segments.sizes_to_offsets(sizes)[:-1] // _ROWS_PER_QUERY
    )
    return [values[start:end] for start, end in pairwise(bounds)]


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each segment delimited by `bounds`."""
    return segments.to_list_array(lists.offsets.to_numpy()[bounds], lists.values)


class _Codec:
    """A per-task BPE codec with an in-memory database and a cache of encoded words."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table, pattern: str) -> None:
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.cuts_at_spaces = pattern == SPLIT_PATTERN
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self.tokens = pa.array(list(ranks), pa.binary())
        self.token_ids = pa.array(list(ranks.values()), pa.int32())
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.from_arrow(merges).create("merges")
        tokens = self.database.from_arrow(
            pa.table({"id": self.token_ids, "token": self.tokens})
        )
        tokens.select("id, hex(token) AS hex").create("vocabulary")
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_at_spaces:
            is_boundary[: max(len(data) - 1, 0)] = (
                data[:-1] == ord(" ")
            ) & _NEVER_SPACE[data[1:]]
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = (
            to_binary_array(data, chunk_bounds).cast(pa.string()).dictionary_encode()
        )

        words_per_chunk = list(
            map(self.split, chunks.dictionary.to_numpy(zero_copy_only=False))
        )
        words = pa.array(words_per_chunk, pa.list_(pa.binary()))
        dict_encoded = words.values.dictionary_encode()
        word_tokens = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        chunk_tokens = _concat_lists(word_tokens, words.offsets.to_numpy()).take(
            chunks.indices
        )
        return _concat_lists(chunk_tokens, np.searchsorted(chunk_bounds, bounds))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decoded = []
        for batch in _split_into_batches(
            ids, ids.value_lengths().fill_null(0).to_numpy()
        ):
            values, bounds = segments.flatten(batch)
            columns = {
                "text": segments.offsets_to_segment_ids(bounds).astype(np.int32),
                "position": np.arange(len(values), dtype=np.int32),
                "id": values,
            }
            result = self._query(DECODE_IDS_SQL, "token_ids", columns).to_pydict()
            if sum(result["known"]) != len(values):
                raise ValueError("Some ids are not in the vocabulary.")
            bytes_by_row = dict(zip(result["text"], result["bytes"]))
            decoded += (bytes_by_row.get(row, b"") for row in range(len(batch)))
        return pa.array(decoded, pa.binary())

    def _forget(self) -> None:
        """Reset the word cache to the vocabulary's own tokens, which are never split."""
        self.words = self.tokens
        self.word_ids = segments.to_list_array(
            np.arange(len(self.tokens) + 1), self.token_ids
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of `words`, which must be distinct, caching any new encodings."""
        if len(self.words) > len(self.tokens) + _MAX_REMEMBERED_WORDS:
            self._forget()
        input_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)

        sizes = pc.binary_length(words).to_numpy()
        short_idx = np.flatnonzero((cache_idx < 0) & (sizes <= MAX_RECURSIVE_BYTES))
        long_idx = np.flatnonzero((cache_idx < 0) & (sizes > MAX_RECURSIVE_BYTES))
        sql_encoded = [
            self._merge(batch)
            for batch in _split_into_batches(words.take(short_idx), sizes[short_idx])
        ]
        heap_encoded = [
            _encode_long_word(word, self.ranks)
            for word in words.take(long_idx).to_pylist()
        ]

        miss_idx = np.concatenate([short_idx, long_idx])
        cache_idx[miss_idx] = len(self.words) + np.arange(len(miss_idx))
        self.words = pa.concat_arrays([self.words, words.take(miss_idx)])
        self.word_ids = pa.concat_arrays(
            [self.word_ids, *sql_encoded, pa.array(heap_encoded, self.word_ids.type)]
        )
        return self.word_ids.take(cache_idx)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, bounds = get_text_buffers(words)
        word_idx = segments.offsets_to_segment_ids(bounds)
        tokens = self.byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[bounds[1:] - 1] = -1
        columns = {
            "word": word_idx.astype(np.int32),
            "position": (np.arange(len(data)) - bounds[word_idx]).astype(np.int32),
            "token": tokens,
            "next": next_tokens,
        }
        merged = self._query(MERGE_WORDS_SQL, "word_bytes", columns)
        word_bounds = np.searchsorted(
            merged["word"].to_numpy(), np.arange(len(words) + 1)
        )
        return segments.to_list_array(word_bounds, merged["token"].to_numpy())

    def _query(
        self, statement: str, table: str, columns: dict[str, np.ndarray]
    ) -> pa.Table:
        self.database.register(table, pa.table(columns))
        return self.database.sql(statement).to_arrow_table()


def _encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one word into token ids in O(n log n) time using a heap."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_merge_candidate(middle: int) -> None:
        if middle in start_by_end and middle in end_by_start:
            start = start_by_end[middle]
            end = end_by_start[middle]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

    for middle in range(1, len(word)):
        push_merge_candidate(middle)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_merge_candidate(start)
            push_merge_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
