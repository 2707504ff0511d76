"""Naive Bayes classifier over the words in a course's title and description.

The model is a table of word weights, fitted in one aggregation and joined to blocks of documents.
The vocabulary need not fit on a single machine, and weights are not shuffled per word occurrence.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseloom.functions.words import tokenize_unicode
from courseloom.operators.joins import skew_join
from courseloom.operators.segments import segment_sums
from courseloom.operators.shipping import register_pickle_by_value
from courseloom.operators.sizing import repartition_for_tokenizing
from courseloom.operators.term_blocks import TermBlock, TermBlocks, matrix_to_list_array
from courseloom.sources.scratch import materialize

register_pickle_by_value(__name__)

# Pseudocount, in courses, that smooths each word's counts towards the overall label distribution.
SMOOTHING = 5

# Minimum G statistic to keep a word; weaker label associations are too likely to be chance.
MIN_EVIDENCE = 12.0

# Sentinel token added to every document, so its weights act as the label priors.
_PRIOR_TOKEN = ""

# Weights are fixed-point integers, so their sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000

_COURSE_COLUMNS = ["course_id", "known", "held_out"]


@dataclass(frozen=True)
class Predictions:
    """Each course's `known` labels, whether it was `held_out`, and its `predicted` labels."""

    courses: DataFrame
    baseline: DataFrame

    def evaluation(self) -> DataFrame:
        """Return the holdout error of the model and of a most-frequent-labels baseline."""
        holdout = self.courses.filter("held_out AND size(known) > 0")
        return holdout.withColumn("baseline", self.baseline.scalar()).selectExpr(
            "count(*) AS held_out_courses",
            "avg(int(NOT arrays_overlap(known, predicted))) AS error",
            "avg(int(NOT arrays_overlap(known, baseline))) AS baseline_error",
        )


def is_held_out() -> Column:
    """True for the holdout set, a deterministic 3/16 of course IDs excluded from training."""
    return F.md5("course_id") < "3"


def predict_labels(
    courses: DataFrame,
    known_labels: Column,
    k: int = 1,
    labels: DataFrame | None = None,
) -> Predictions:
    """Train on the array column `known_labels` and predict the top `k` labels for every course.

    Label cardinality must be low. Labels in `labels` can be predicted even if unseen in training.
    """
    docs = courses.select(
        "course_id",
        known_labels.alias("known"),
        is_held_out().alias("held_out"),
        F.concat_ws(" ", "title", "short_description").alias("text"),
    )
    weights = _fit(docs.filter("NOT held_out AND size(known) > 0"), labels)
    predictions = (
        _score_labels(docs, weights)
        .groupBy(*_COURSE_COLUMNS, "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*_COURSE_COLUMNS)
        .agg(_top_labels(k).alias("predicted"))
    )
    baseline = weights.filter(F.col("word") == _PRIOR_TOKEN).agg(_top_labels(k))
    return Predictions(materialize(predictions, "predictions"), baseline)


def _score_labels(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the total word `weight` for each document and `label`."""
    priors = weights.filter(F.col("word") == _PRIOR_TOKEN)
    labels = priors.agg(F.sort_array(F.collect_list("label"))).first()[0] or [None]
    sums = (
        F.sum(F.when(F.col("label") == name, F.col("weight")).otherwise(0))
        for name in labels
    )
    model = weights.groupBy(F.col("word").alias("term"))
    model = model.agg(F.array(*sums).cast("array<double>").alias("sums"))

    tokenized = repartition_for_tokenizing(docs, "course_id").select(
        *_COURSE_COLUMNS, _distinct_words().alias("terms")
    )
    tokenized = tokenized.withColumn(
        "values", F.array_repeat(F.lit(1), F.size("terms"))
    )
    schema = tokenized.select(
        *_COURSE_COLUMNS, F.array(F.lit(0.0)).alias("sums")
    ).schema.simpleString()
    scored = TermBlocks.deal(tokenized, "course_id", len(labels)).apply(
        model, _sum_block_weights, schema
    )
    label_array = F.lit(labels).cast(f"array<{dict(weights.dtypes)['label']}>")
    entries = F.arrays_zip(label_array, F.col("sums").cast("array<long>"))
    return scored.repartition("course_id").select(
        "*", F.inline(entries).alias("label", "weight")
    )


def _sum_block_weights(block: TermBlock) -> pa.Table:
    sums = matrix_to_list_array(segment_sums(block.model, block.bounds))
    return block.texts.select(_COURSE_COLUMNS).append_column("sums", sums)


def _distinct_words() -> Column:
    return F.array_union(tokenize_unicode(F.lower("text")), F.lit([_PRIOR_TOKEN]))


def _explode_words(docs: DataFrame) -> DataFrame:
    words = F.explode(_distinct_words())
    return (
        repartition_for_tokenizing(docs, "course_id")
        .withColumn("word", words)
        .drop("text")
    )


def _fit(train_docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    counts = _explode_words(train_docs).selectExpr(
        "word", "explode(known) AS label", "1L AS n"
    )
    if labels is not None:
        counts = counts.union(labels.select(F.lit(_PRIOR_TOKEN), "label", F.lit(0)))
    counts = materialize(
        counts.groupBy("word", "label").agg(F.sum("n").alias("n")), "word-counts"
    )

    n = F.col("n")
    label_share = F.col("share")
    word_window = Window.partitionBy("word")
    total_count = counts.select(F.sum("n")).scalar()
    label_shares = counts.groupBy("label").agg(
        F.try_divide(F.sum("n"), total_count).alias("share")
    )
    is_prior = F.col("word") == _PRIOR_TOKEN
    weight = F.when(is_prior, F.log1p(n)).otherwise(
        F.log1p(n / (SMOOTHING * label_share))
    )
    model = (
        skew_join(counts, label_shares, "label")
        .withColumn("expected", F.sum(n).over(word_window) * label_share)
        .withColumn(
            "evidence",
            F.sum(2 * n * F.log(F.try_divide(n, "expected"))).over(word_window),
        )
        .filter(is_prior | (F.col("evidence") >= MIN_EVIDENCE))
        .select(
            "word", "label", (weight * _FIXED_POINT_SCALE).cast("long").alias("weight")
        )
    )
    return materialize(model, "word-weights")


def _top_labels(k: int) -> Column:
    candidate = F.when(F.isnotnull("label"), F.struct(-F.col("weight"), "label"))
    return F.slice(F.sort_array(F.collect_list(candidate))["label"], 1, k)
