"""Stop word and stem lookup tables for search and similarity, with built-in defaults."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.schema import TABLE_SCHEMAS
from courseloom.sources.tables import create_empty_df, create_single_row_df


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read stop words from Parquet at `path`, defaulting to Spark's English list."""
    if path:
        return spark.read.schema(TABLE_SCHEMAS["stop_words"]).parquet(path)
    default_words = " ".join(StopWordsRemover.loadDefaultStopWords("english"))
    return create_single_row_df(spark, words=default_words).select(
        F.explode(F.split("words", " ")).alias("word")
    )


def read_word_stems(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read word stems from Parquet at `path`, defaulting to an empty table (no stemming)."""
    if path:
        return spark.read.schema(TABLE_SCHEMAS["word_stems"]).parquet(path)
    return create_empty_df(spark, TABLE_SCHEMAS["word_stems"])
