"""TF-IDF vectors of the comparison corpus."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.functions.vectors import sparse_vector, l2_normalize
from courseloom.functions.words import ascii_tokens
from courseloom.operators.joins import BLOCK_COL, skew_join, skew_join_in_blocks
from courseloom.operators.sizing import repartition_for_tokenizing
from courseloom.recommend.corpus import build_comparison_corpus
from courseloom.sources.scratch import materialize, materialize_with_metric

MIN_TOKENS = 5
NUM_HASH_FEATURES = 262_144


@dataclass(frozen=True)
class Vocabulary:
    """Per-term document frequency (`df`) and `occurrences` across `corpus_size` documents."""

    terms: DataFrame
    corpus_size: int

    def idf(self) -> Column:
        """Return the smoothed inverse document frequency computed from the `df` column."""
        return F.log((self.corpus_size + 1) / (F.col("df") + 1))

    def weigh(self, counts: DataFrame) -> DataFrame:
        """Build an L2-normalized TF-IDF `vector` per document from the output of `count_terms`.

        Documents with fewer than MIN_TOKENS tokens are dropped. The `tfs` and `dfs` arrays are
        aligned with the vector. All vectors use the same term order, rarest first.
        Out-of-vocabulary terms have df 0.
        """
        entry = F.struct("df", "term", "tf", (F.col("tf") * self.idf()).alias("raw"))
        vector = sparse_vector(
            F.col("entries.term"), l2_normalize(F.col("entries.raw"))
        )
        return (
            skew_join_in_blocks(
                counts, self.terms.select("term", "df"), ["term"], "course_id"
            )
            .fillna({"df": 0})
            .groupBy("course_id", "language", BLOCK_COL)
            .agg(
                F.sort_array(F.collect_list(entry)).alias("entries"),
                F.sum("tf").alias("tokens"),
            )
            .filter(F.col("tokens") >= MIN_TOKENS)
            .withColumns(
                {
                    "vector": vector,
                    "tfs": F.col("entries.tf"),
                    "dfs": F.col("entries.df"),
                }
            )
            .drop("entries", "tokens", BLOCK_COL)
        )


@dataclass(frozen=True)
class Features:
    """A vocabulary fitted on a whole corpus across all languages, and the corpus's vectors."""

    vocabulary: Vocabulary
    vectors: DataFrame

    @classmethod
    def of_catalog(
        cls, courses: DataFrame, stop_words: DataFrame, num_features: int | None = None
    ) -> "Features":
        """Fit TF-IDF features on a catalog's comparison corpus."""
        # Use the same partitioning as term counting so that Spark skips the second shuffle.
        return cls.fit(
            build_comparison_corpus(repartition_for_tokenizing(courses, "course_id")),
            stop_words,
            num_features,
        )

    @classmethod
    def fit(
        cls, corpus: DataFrame, stop_words: DataFrame, num_features: int | None = None
    ) -> "Features":
        """Fit TF-IDF features on `corpus`, hashing terms into `num_features` buckets if given."""
        counts, corpus_size = materialize_with_metric(
            _count_terms_with_sentinel(corpus, stop_words),
            "term-counts",
            F.count_if(F.isnull("term")),
        )
        counts = counts.filter("term IS NOT NULL")
        if num_features:
            counts = materialize(_hash_terms(counts, num_features), "slot-counts")
        term_stats = counts.groupBy("term").agg(
            F.count("*").alias("df"), F.sum("tf").alias("occurrences")
        )
        vocabulary = Vocabulary(materialize(term_stats, "vocabulary"), corpus_size)
        return cls(vocabulary, vocabulary.weigh(counts))

    def weights(self) -> DataFrame:
        """Explode the vectors into one row per course and term."""
        entries = "inline(arrays_zip(vector.terms, tfs, vector.weights)) AS (term, tf, weight)"
        return self.vectors.selectExpr("course_id", "language", entries)


def count_terms(corpus: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute term frequencies (`tf`) per document, excluding stop words."""
    return _count_terms_with_sentinel(corpus, stop_words).filter("term IS NOT NULL")


def count_tokens(corpus: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the `tokens` in each document, including repeats and excluding stop words."""
    return (
        _explode_tokens(corpus, stop_words)
        .groupBy("course_id")
        .agg(F.count("term").alias("tokens"))
    )


def _count_terms_with_sentinel(corpus: DataFrame, stop_words: DataFrame) -> DataFrame:
    tokens = _explode_tokens(corpus, stop_words)
    return tokens.groupBy("course_id", "language", "term").agg(F.count("*").alias("tf"))


def _explode_tokens(corpus: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row per token, plus a null sentinel per document so empty ones are counted too.

    Documents are repartitioned by course first to avoid shuffling the far more numerous tokens.
    """
    tokens = F.explode(F.array_append(ascii_tokens("text"), F.lit(None).cast("string")))
    words = repartition_for_tokenizing(corpus, "course_id").select(
        "course_id", "language", tokens.alias("word")
    )
    return skew_join(words, stop_words, "word", "left_anti").withColumnRenamed(
        "word", "term"
    )


def _hash_terms(counts: DataFrame, num_features: int) -> DataFrame:
    """Replace each term with its MurmurHash3 feature index, summing counts on collision."""
    # HashingTF computes the standard MurmurHash3, which Spark's SQL hash() does not.
    hasher = HashingTF(numFeatures=num_features, inputCol="term", outputCol="hashed")
    feature_index = F.get(F.unwrap_udt("hashed")["indices"], 0).cast("long")
    return (
        hasher.transform(counts.withColumn("term", F.array("term")))
        .groupBy("course_id", "language", feature_index.alias("term"))
        .agg(F.sum("tf").alias("tf"))
    )
