"""Text corpus preparation for course similarity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from courseloom.functions.labels import normalize_language
from courseloom.operators.columns import with_column_no_pushdown
from courseloom.operators.ranking import top_k
from courseloom.operators.sizing import repartition_for_tokenizing
from courseloom.sources.tables import require_column

MIN_TEXT_LENGTH = 80
SAMPLE_SEED = 42

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_comparison_texts(
    courses: DataFrame, carry: Sequence[str] = ("course_id",)
) -> DataFrame:
    """Return each course's normalized `language` and `text` (description and keywords, no title).

    The source columns are optional, and keywords may be an array or a scalar.
    """
    raw_text = F.concat_ws(
        " ",
        _column_as_string(courses, "short_description"),
        _column_as_string(courses, "keywords"),
    )
    texts = with_column_no_pushdown(
        courses, "text", F.regexp_replace(F.trim(raw_text), r"\s{2,}|[^\S ]", " ")
    )
    language = normalize_language(_column_as_string(courses, "language")).alias(
        "language"
    )
    return texts.select(*carry, language, "text")


def _column_as_string(courses: DataFrame, name: str) -> Column:
    if name not in courses.columns:
        return F.lit(None).cast("string")
    if isinstance(courses.schema[name].dataType, ArrayType):
        return F.concat_ws(" ", F.col(name).cast("array<string>"))
    return F.col(name).cast("string")


def build_comparison_corpus(
    courses: DataFrame,
    min_text_length: int = MIN_TEXT_LENGTH,
    carry: Sequence[str] = ("course_id",),
) -> DataFrame:
    """Return comparison texts that meet the minimum length and have a language, even 'unknown'."""
    texts = build_comparison_texts(courses, carry)
    return texts.filter(
        (F.col("language") != "") & (F.length("text") >= min_text_length)
    )


def deduplicate_by_id(corpus: DataFrame, id_column: str) -> DataFrame:
    """Keep the row that sorts first per non-null id, with the id's row count as `candidates`."""
    value_columns = [name for name in corpus.columns if name != id_column]
    return (
        corpus.filter(F.isnotnull(id_column))
        .groupBy(id_column)
        .agg(
            F.count("*").alias("candidates"),
            F.min(F.struct(*value_columns)).alias("chosen"),
        )
        .select(id_column, "candidates", "chosen.*")
    )


def build_document_corpus(
    documents: DataFrame, id_column: str, min_text_length: int
) -> DataFrame:
    """Build a corpus from any document table, casting ids to deduplicated string course_ids."""
    require_column(documents, id_column)
    keyed_documents = documents.withColumn("course_id", F.col(id_column).cast("string"))
    # Repartition once so that deduplication and term counting share a single shuffle.
    corpus = build_comparison_corpus(
        repartition_for_tokenizing(keyed_documents, "course_id"), min_text_length
    )
    return deduplicate_by_id(corpus, "course_id").drop("candidates")


def sample(corpus: DataFrame, size: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """Return a uniform sample of exactly `size` rows, or all rows if there are fewer.

    The sample is determined by the ids and seed, regardless of row order.
    """
    sample_hash = F.xxhash64("course_id", F.lit(seed))
    return top_k(corpus, [], [sample_hash, "course_id"], size).drop("position")


def profile_text_lengths(
    courses: DataFrame, min_text_length: int = MIN_TEXT_LENGTH
) -> DataFrame:
    """Count too-short texts and estimate length quantiles (0.1% rank error) per language."""
    length = F.length("text").cast("long")
    return (
        build_comparison_texts(courses)
        .filter("language != ''")
        .groupBy("language")
        .agg(
            F.count("*").alias("courses"),
            F.count_if(length < min_text_length).alias("too_short"),
            F.percentile_approx(length, list(QUANTILES.values()), 1000).alias(
                "lengths"
            ),
        )
        .withColumns(
            {name: F.get("lengths", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("lengths")
    )
