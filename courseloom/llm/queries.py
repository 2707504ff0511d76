"""Predefined queries that run the operators on a directory of tables with production settings.

Each takes a SparkSession and a directory containing `documents.parquet` (plus `labels.parquet` or
`benchmark.parquet` where needed) and returns one row per document. Long outputs are reported as
SHA-256 digests, so that two runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.llm import bpe
from courseloom.llm.decontamination import find_contamination
from courseloom.llm.exact_dedup import find_exact_duplicates
from courseloom.llm.identifiers import IDENTIFIER_PATTERNS
from courseloom.llm.jaccard_join import cluster_near_duplicates
from courseloom.llm.katz import fit_katz
from courseloom.llm.language_id import fit_language_model
from courseloom.llm.quality import fit_quality_model
from courseloom.llm.sanitisation import sanitise
from courseloom.llm.substring_dedup import remove_repeated_passages

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY = 0.3


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load RANK_FILE from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.read(Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a Katz trigram model fit on 6/7 of the corpus."""
    docs = read(spark, data_dir)
    held_out = _is_held_out(folds=7, fold=2)
    model = fit_katz(docs.filter(~held_out), order=3)
    train_tokens = F.lit(model.summary.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, choosing the largest id to keep."""
    return find_exact_duplicates(read(spark, data_dir), keep="largest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality with a model trained on 4/5 of the labels."""
    docs = read(spark, data_dir)
    held_out = _is_held_out(folds=5, fold=0)
    model = fit_quality_model(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out, "score", predicted)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a model trained on 3/4 of the documents."""
    docs = read(spark, data_dir)
    held_out = _is_held_out(folds=4, fold=2)
    model = fit_language_model(docs.filter(~held_out))
    return model.predict(docs).select("doc_id", held_out, "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's identifiers by kind and list all spans masked by sanitisation."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return sanitise(read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 35 or more words and summarise the remaining text."""
    return remove_repeated_passages(read(spark, data_dir), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text with the multilingual vocabulary and decode it again."""
    return bpe.encode(
        read(spark, data_dir), load_multilingual_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each text's word 13-gram overlap with the benchmark and report the matching items."""
    return find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 on 5-word shingles."""
    return cluster_near_duplicates(
        read(spark, data_dir), threshold=0.75, shingle_words=5
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a row is in the held-out fold. Rows with a null id are always held out."""
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return F.coalesce(checksum % folds == fold, F.lit(True)).alias("held_out")
