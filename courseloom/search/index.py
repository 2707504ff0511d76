"""Inverted index for full-text search, with one entry per (term, course) pair."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.words import fold, tokenize_unicode
from courseloom.operators.joins import attach, skew_join
from courseloom.operators.sizing import repartition_for_tokenizing
from courseloom.sources.scratch import materialize_with_metric

INDEXED_FIELDS = ["title", "short_description", "keywords"]
FIELD_TF_COLUMNS = ["title_tf", "description_tf", "keyword_tf"]
ENTRY_KEY = ["term", "course_id"]
ENTRY_COLUMNS = [*ENTRY_KEY, *FIELD_TF_COLUMNS, "tf"]


@dataclass(frozen=True)
class Analyzer:
    """Converts text to index terms. Courses and searches must use the same analyzer."""

    stop_words: DataFrame
    word_stems: DataFrame

    def terms(self, df: DataFrame, text_col: str) -> DataFrame:
        """Tokenize `text_col` into rows of stemmed `term` and `word_no`, dropping stop words."""
        tokens = F.posexplode(tokenize_unicode(fold(F.col(text_col)))).alias(
            "word_no", "word"
        )
        filtered = skew_join(
            df.select("*", tokens).drop(text_col), self.stop_words, "word", "left_anti"
        )
        stemmed = skew_join(filtered, self.word_stems, "word", "left")
        return stemmed.withColumn("term", F.coalesce("stem", "word")).drop(
            "word", "stem"
        )


def build_index_entries(
    courses: DataFrame, analyzer: Analyzer, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute term frequencies for each course's title, description and keywords.

    Repartitioning by course before tokenizing avoids shuffling the far more numerous token rows.
    Columns in `carry` are passed through to every entry of their course.
    """
    texts = F.array("title", "short_description", F.concat_ws(" ", "keywords"))
    fields = repartition_for_tokenizing(courses, "course_id").select(
        "course_id", *carry, F.posexplode(texts).alias("field", "text")
    )
    field_counts = (
        F.expr(f"count_if(field = {i}) AS {name}")
        for i, name in enumerate(FIELD_TF_COLUMNS)
    )
    return (
        analyzer.terms(fields, "text")
        .groupBy(*ENTRY_KEY, *carry)
        .agg(*field_counts, F.count("*").alias("tf"))
    )


def compute_index_changes(
    courses: DataFrame, upserts: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return the index entries changed by `upserts`, with their new counts and `old_tf`.

    `courses` contains the previous versions, if any. Deleted entries have all counts set to 0.
    Only courses whose indexed text changed are analysed.
    """
    indexed_text = F.struct(*INDEXED_FIELDS)
    versions = (
        upserts.select("course_id", indexed_text.alias("new"))
        .transform(
            attach,
            courses.select("course_id", indexed_text.alias("old")),
            "course_id",
            "left",
        )
        .filter("NOT old <=> new")
        .selectExpr("course_id", "stack(2, false, old, true, new) AS (is_new, text)")
        .select("course_id", "is_new", "text.*")
    )
    tf_columns = [*FIELD_TF_COLUMNS, "tf"]
    return (
        build_index_entries(versions, analyzer, carry=["is_new"])
        .groupBy(*ENTRY_KEY)
        .agg(
            *(
                F.expr(f"sum(IF(is_new, 0, {name})) AS old_{name}")
                for name in tf_columns
            ),
            *(F.expr(f"sum(IF(is_new, {name}, 0)) AS {name}") for name in tf_columns),
        )
        .filter(" OR ".join(f"{name} != old_{name}" for name in FIELD_TF_COLUMNS))
        .select(*ENTRY_COLUMNS, "old_tf")
    )


def find_frequent_terms(
    courses: DataFrame, analyzer: Analyzer, min_share: float = 0.001
) -> DataFrame:
    """Return the terms that account for at least `min_share` of the `total` term occurrences.

    Map-side aggregation before the shuffle makes exact counts as cheap as an approximate sketch.
    """
    texts = courses.select(F.concat_ws(" ", *INDEXED_FIELDS).alias("text"))
    counts = (
        analyzer.terms(texts, "text")
        .groupBy("term")
        .agg(F.count("*").alias("occurrences"))
    )
    counts, total = materialize_with_metric(counts, "term-counts", F.sum("occurrences"))
    return counts.withColumn("total", F.lit(total).cast("long")).filter(
        F.col("occurrences") >= F.col("total") * min_share
    )
