"""Five-stage pipeline that filters, deduplicates and tokenizes raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The
first four return the `documents` columns unchanged and drop any other column. The first
deduplication stage drops rows with a null id and collapses rows with the same id into one. Every
stage returns an empty table for empty input.

    spark-submit corpus_pipeline.py <folder with documents and benchmark> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.llm import bpe
from courseloom.llm.decontamination import drop_contaminated
from courseloom.llm.documents import deduplicate_by_id, write_staging_table, exclude_ids
from courseloom.llm.exact_dedup import find_exact_duplicates
from courseloom.llm.jaccard_join import cluster_near_duplicates
from courseloom.llm.language_id import UNDETERMINED, fit_language_model
from courseloom.llm.queries import load_multilingual_vocabulary, read
from courseloom.session import build_session
from courseloom.sources.scratch import scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below MIN_LANGUAGE_SCORE.

    The language model is trained on the labelled rows. If there are none, only null texts and
    texts without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.select(_document_columns(docs)).filter(
            F.col("text").rlike(r"\p{L}")
        )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        model.predict(docs, carry=_document_columns(docs))
        .filter(is_identified)
        .select(_document_columns(docs))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the smallest id. Null is treated as empty."""
    unique_docs = deduplicate_by_id(docs.select(_document_columns(docs)))
    return exclude_ids(
        unique_docs, find_exact_duplicates(unique_docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Null and wordless texts are retained."""
    unique_docs = deduplicate_by_id(docs.select(_document_columns(docs)))
    return exclude_ids(
        unique_docs,
        cluster_near_duplicates(unique_docs).filter("doc_id != component_id"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with at least 5% benchmark overlap. Null and empty texts are retained."""
    return drop_contaminated(
        docs, read(spark, sf_dir, "benchmark"), carry=_document_columns(docs)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token `ids`, `n_tokens` and a `round_trip` flag (the ids decode to the original text).

    A null text produces no tokens.
    """
    encoded = bpe.encode(
        docs, load_multilingual_vocabulary(), _document_columns(docs), round_trip=True
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        *_document_columns(docs), "ids", n_tokens, is_lossless.alias("round_trip")
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to a staging table."""
    docs = read(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = write_staging_table(stage(spark, docs, sf_dir), name)
    return docs


def _document_columns(docs: DataFrame) -> list[str]:
    return [name for name in DOCUMENT_COLUMNS if name in docs.columns]


def main() -> None:
    parser = argparse.ArgumentParser(description="From raw documents to token ids.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
