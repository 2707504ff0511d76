"""Text quality scoring with an additive model over document-level signals.

Tasks compute the signals and sum the values from the model's lookup tables; no text is shuffled.
The model is fitted on a bounded sample of the labelled rows' signals.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.llm import arrays
from courseloom.llm.additive_model import AdditiveModel, fit_additive_model
from courseloom.llm.documents import (
    map_documents,
    bounded_sample,
    deduplicate_by_id,
    write_staging_table,
    texts,
)
from courseloom.llm.words import Words, build_byte_mask, get_text_buffers
from courseloom.operators import segments

MAX_TRAINING_ROWS = 200_000

_BYTE_CLASSES = {
    "upper_case": build_byte_mask(range(ord("A"), ord("Z") + 1)),
    "digits": build_byte_mask(b"0123456789"),
    "sentence_marks": build_byte_mask(b".,"),
    "exclamations": build_byte_mask(b"!?"),
    "symbols": build_byte_mask(b"#$%&*+/<=>@[\\]^_`{|}~"),
    "other_scripts": build_byte_mask(range(0x80, 0x100)),
    "line_breaks": build_byte_mask(b"\n"),
}

SIGNALS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "top_word",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
    "finished_lines",
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. The features of `additive` follow the order of SIGNALS."""

    additive: AdditiveModel

    def score(self, docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return doc_id, the `carry` columns and `score`, the probability that the text is good.

        Scores depend only on the text. A null text is treated as empty, so all its signals are 0.
        Duplicate rows and rows with a null id are scored like any other, other columns are ignored,
        and empty input gives an empty result.
        """

        def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [self.additive.probability(compute_signals(batch["text"]))]

        return map_documents(docs, lambda: score_batch, "score double", carry)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model to `labels` (doc_id, quality of 0 or 1) on at most `max_training_rows` documents.

    Null labels and labels with no matching document are ignored, and a document with conflicting
    labels is treated as bad. Rows with a null id are dropped, and rows are deduplicated by id. If
    there are no labels, every text scores 0.5.
    """

    def extract_signals(batch: pa.RecordBatch) -> list[pa.Array]:
        bounds = np.arange(batch.num_rows + 1) * len(SIGNALS)
        return [segments.to_list_array(bounds, compute_signals(batch["text"]).ravel())]

    doc_labels = labels.groupBy("doc_id").agg(
        F.min(F.col("quality").cast("int") > 0).alias("good")
    )
    signals = map_documents(
        deduplicate_by_id(texts(docs)), lambda: extract_signals, "signals array<double>"
    )
    examples = write_staging_table(
        signals.join(doc_labels.dropna(), "doc_id"), "labelled-signals"
    )
    sample = bounded_sample(
        examples, "good", max_training_rows, balanced=False
    ).toArrow()
    features = (
        sample["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(SIGNALS))
    )
    return QualityModel(
        fit_additive_model(features, sample["good"].to_numpy().astype(float))
    )


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of SIGNALS per text.

    All signals except the logarithms are fractions of the text's bytes, words or lines.
    """
    data, bounds = get_text_buffers(texts)
    byte_counts = np.bincount(
        segments.offsets_to_segment_ids(bounds) << 8 | data, minlength=len(texts) << 8
    )
    byte_counts, sizes = byte_counts.reshape(-1, 256), np.maximum(np.diff(bounds), 1)
    signals = {
        name: byte_counts[:, mask].sum(axis=1) / sizes
        for name, mask in _BYTE_CLASSES.items()
    }

    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    lengths = words.lengths
    word_counts = np.maximum(words.counts, 1)
    starts, row_indices = words.window_starts(2)
    signals["log_words"] = np.log1p(words.counts)
    signals["log_word_length"] = np.log1p(
        segments.segment_sums(lengths, words.bounds) / word_counts
    )
    signals["short_words"] = (
        segments.segment_sums(lengths <= 3, words.bounds) / word_counts
    )
    signals["long_words"] = (
        segments.segment_sums(lengths >= 16, words.bounds) / word_counts
    )
    adjacent_repeat_rows = row_indices[hashes[starts] == hashes[starts + 1]]
    signals["stutters"] = (
        np.bincount(adjacent_repeat_rows, minlength=len(texts)) / word_counts
    )
    signals["repeated_words"], signals["top_word"] = _repetition_ratios(
        words, hashes, 1
    )
    signals["repeated_pairs"], _ = _repetition_ratios(words, hashes, 2)
    signals["repeated_phrases"], _ = _repetition_ratios(words, hashes, 6)

    lines = Words.of(texts, ~build_byte_mask(b"\r\n"))
    has_end_punctuation = build_byte_mask(b'.!?"')[
        data[lines.byte_starts + lines.lengths - 1]
    ]
    line_counts = np.maximum(lines.counts, 1)
    signals["repeated_lines"], _ = _repetition_ratios(lines, lines.hashes(), 1)
    signals["finished_lines"] = (
        segments.segment_sums(has_end_punctuation, lines.bounds) / line_counts
    )
    return np.column_stack([signals[name] for name in SIGNALS])


def _repetition_ratios(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate n-gram fraction and most frequent n-gram fraction.

    The first occurrence of an n-gram does not count as a duplicate.
    """
    starts, row_indices = words.window_starts(ngram_size)
    ngram_hashes = arrays.window_hashes(hashes, ngram_size)[starts]
    keys = np.sort(row_indices.astype(np.uint64) << 44 | ngram_hashes >> 20)
    run_offsets = segments.find_run_offsets(keys)
    run_rows = row_indices[run_offsets[:-1]]
    run_lengths = np.diff(run_offsets)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, run_rows, run_lengths)
    num_ngrams = np.maximum(words.counts - ngram_size + 1, 1)
    return (
        np.bincount(run_rows, run_lengths - 1, len(num_ngrams)) / num_ngrams,
        max_counts / num_ngrams,
    )
