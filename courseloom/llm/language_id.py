"""Language identification by logistic regression on TF-IDF character n-grams.

N-grams are hashed into a fixed number of features, which bounds the model size. Document
frequencies are computed over all labelled documents, the weights are fitted on a bounded sample of
them, and prediction is a single pass over the texts without a shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.llm import arrays
from courseloom.llm.documents import (
    map_documents,
    bounded_sample,
    deduplicate_by_id,
    write_staging_table,
    texts,
)
from courseloom.llm.ftrl import (
    Example,
    FtrlOptimiser,
    SparseRows,
    fit_temperature,
    softmax,
)
from courseloom.llm.words import split_text_batches
from courseloom.operators import segments
from courseloom.operators.shipping import Batches

UNDETERMINED = "und"
MAX_NGRAM = 3
HASH_BITS = 18
NUM_FEATURES = 1 << HASH_BITS
MAX_TRAINING_ROWS = 8_000

# Every Nth sampled row of each language is held out of training for temperature scaling.
CALIBRATION_STRIDE = 5

# Target partition size when fetching the sample's vectors to the driver. Does not affect the model.
FETCHED_BYTES = 4 << 20

# A slice has fewer than 8,192 rows, so a row index and a feature index fit into 32 bits together.
_SLICE_BYTES = 256 << 10
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` has one row of NUM_FEATURES values, mostly zero, for each of the sorted `languages`.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return doc_id, the `carry` columns, `lang_pred` and its calibrated probability `score`.

        Predictions depend only on the text. A text that is null or has no letters gets `und` with
        score 0, as does every text if the model has no languages. Ties resolve to the language that
        sorts first. Duplicate rows and rows with a null id are classified like any other, other
        columns are ignored, and empty input gives an empty result.
        """
        label_names = pa.array([*self.languages, UNDETERMINED])
        calibrated_weights = self.weights / self.temperature
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.idf, calibrated_weights)
        )

        def classify(batch: pa.RecordBatch) -> list:
            idf, weights = broadcast_model.value
            predictions = np.full(batch.num_rows, len(weights))
            scores = np.zeros(batch.num_rows)
            if len(weights):
                probabilities = softmax(
                    tf_idf(count_ngrams(batch["text"]), idf).logits(weights)
                )
                has_letters = pc.match_substring_regex(batch["text"], r"\pL").fill_null(
                    False
                )
                is_valid = has_letters.to_numpy(zero_copy_only=False)
                predictions[is_valid] = probabilities[is_valid].argmax(axis=1)
                scores[is_valid] = probabilities[is_valid].max(axis=1)
            return [label_names.take(predictions), scores]

        schema = "lang_pred string, score double"
        return map_documents(docs, lambda: classify, schema, carry, _SLICE_BYTES)


def fit_language_model(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> LanguageModel:
    """Fit a classifier that predicts `lang` from the text, using the labelled rows.

    The weights and temperature are fitted on at most `max_training_rows` untruncated texts, with an
    equal quota per language. Rows with a null id or no letters are dropped, and rows are
    deduplicated by id. If there are no labelled rows, the model has no languages.
    """
    labelled = (
        texts(docs, ["lang"]).withColumn("lang", F.col("lang").cast("string")).dropna()
    )
    labelled = deduplicate_by_id(labelled).filter(F.col("text").rlike(r"\p{L}"))
    idf = _compute_idf(labelled)

    def vectorise(batch: pa.RecordBatch) -> list[pa.Array]:
        features = tf_idf(count_ngrams(batch["text"]), idf)
        fields = features.slots, features.values
        packed = (
            [*map(bytes, np.split(field, features.bounds[1:-1]))] for field in fields
        )
        sort_keys = arrays.combine(batch["doc_id"].to_numpy().view(np.uint64), 1)
        # Flip the sign bit so that the unsigned order is preserved in the signed view.
        sort_keys = (sort_keys ^ np.uint64(1 << 63)).view(np.int64)
        return [
            pa.array(sort_keys),
            *(pa.array(field, pa.binary()) for field in packed),
        ]

    sampled_ids = bounded_sample(
        labelled.select("doc_id", "lang"), "lang", max_training_rows, True
    )
    sampled_docs = labelled.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    schema = "turn long, slots binary, values binary"
    sample = write_staging_table(
        map_documents(sampled_docs, lambda: vectorise, schema, ["lang"], _SLICE_BYTES),
        "sample",
    )
    vector_bytes = F.sum(F.octet_length("slots") + F.octet_length("values"))
    bytes_by_lang = dict(sample.groupBy("lang").agg(vector_bytes).collect())
    if not bytes_by_lang:
        return LanguageModel((), idf, np.zeros((0, NUM_FEATURES), np.float32), 1.0)

    languages = tuple(sorted(bytes_by_lang))
    num_partitions = sum(bytes_by_lang.values()) // FETCHED_BYTES + 1
    sorted_sample = sample.repartitionByRange(
        num_partitions, "turn"
    ).sortWithinPartitions("turn")
    shape = len(languages), NUM_FEATURES
    weights = optimiser.fit_stream(
        lambda: _iter_examples(sorted_sample, languages, held=False), shape
    )
    logits, labels = [], []
    for indices, values, label in _iter_examples(sorted_sample, languages, held=True):
        logits.append(
            SparseRows(indices, values, np.array([0, len(indices)])).logits(weights)[0]
        )
        labels.append(label)
    temperature = fit_temperature(np.array(logits), np.array(labels))
    return LanguageModel(languages, idf, weights, temperature)


def _iter_examples(
    sample: DataFrame, languages: Sequence[str], held: bool
) -> Iterator[Example]:
    """Yield the sorted sample's training examples, or its held-out examples if `held` is true.

    Rows are fetched to the driver one partition at a time.
    """
    label_by_lang = {lang: label for label, lang in enumerate(languages)}
    label_counts = Counter()
    for row in sample.toLocalIterator():
        label = label_by_lang[row["lang"]]
        label_counts[label] += 1
        if (label_counts[label] % CALIBRATION_STRIDE == 0) == held:
            indices = np.frombuffer(row["slots"], np.int32)
            yield indices, np.frombuffer(row["values"], np.float32), label


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams (n = 1 to MAX_NGRAM) of each lower-cased, padded text."""
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    row_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << HASH_BITS
    key_prefixes = np.repeat(row_prefixes[:-1], [len(text) for text in padded])

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[offset:]
        ) * _HASH_MULTIPLIER
        same_row = key_prefixes[: len(hashes)] == key_prefixes[offset:]
        keys.append((key_prefixes[offset:] | hashes >> (32 - HASH_BITS))[same_row])
    sorted_keys = np.sort(np.concatenate(keys))
    run_offsets = segments.find_run_offsets(sorted_keys)
    unique_keys = sorted_keys[run_offsets[:-1]]
    indices = (unique_keys & (NUM_FEATURES - 1)).astype(np.int32)
    return SparseRows(
        indices, np.diff(run_offsets), np.searchsorted(unique_keys, row_prefixes)
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequency."""
    values = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.slots]
    norms = np.sqrt(segments.segment_sums(values**2, counts.bounds)).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature, using one extra index to count the documents."""

    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            np.add.at(doc_freqs, count_ngrams(batch["text"]).slots, 1)
            doc_freqs[NUM_FEATURES] += batch.num_rows
        indices = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"slot": indices, "holders": doc_freqs[indices]})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "slot long, holders long"
    )
    totals = (
        partial_counts.groupBy("slot").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals["slot"].to_numpy()] = totals["holders"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    ).astype(np.float32)
