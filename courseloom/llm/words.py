"""Vectorized tokenization of Arrow text arrays, without creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from courseloom.llm.arrays import find_runs
from courseloom.operators.segments import (
    sizes_to_offsets,
    expand_ranges,
    find_run_offsets,
)
from courseloom.operators.shipping import Batches

# Fixed per-row overhead, which bounds the row count of a slice even when its texts are empty.
ROW_BYTES = 64


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE_MASK = ~build_byte_mask(b" \t\n\v\f\r")


def split_text_batches(batches: Batches, slice_bytes: int) -> Batches:
    """Split batches at row boundaries into evenly sized slices of about `slice_bytes`."""
    for batch in batches:
        bounds = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        num_slices = max(round(bounds[-1] / slice_bytes), 1)
        for start, end in pairwise(
            find_run_offsets(bounds[:-1] * num_slices // max(bounds[-1], 1))
        ):
            yield batch.slice(start, end - start)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each text."""
    binary_texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[binary_texts.offset :][
        : len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte array and its segment offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A tokenized batch: each word's bytes and byte offset, and each text's word offsets."""

    values: pa.Array
    byte_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
    ) -> "Words":
        """Tokenize `texts` into maximal runs of the bytes selected by `word_byte_mask`."""
        data, bounds = get_text_buffers(texts)
        is_word_byte = word_byte_mask[data]
        starts, ends = find_runs(is_word_byte, bounds)
        values = to_binary_array(data[is_word_byte], sizes_to_offsets(ends - starts))
        return cls(values, starts, np.searchsorted(starts, bounds))

    def __len__(self) -> int:
        return len(self.values)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return pc.binary_length(self.values).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes, indices = self.distinct_hashes()
        return hashes[indices]

    def distinct_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes, encoded.indices.to_numpy()

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of each `width`-word window within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return expand_ranges(self.bounds[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )
