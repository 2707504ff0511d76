"""Test the quality and language classifiers for holdout accuracy and edge-case handling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courseloom.llm import queries
from courseloom.llm.additive_model import fit_additive_model
from courseloom.llm.documents import bounded_sample
from courseloom.llm.ftrl import FtrlOptimiser, SparseRows, fit_temperature, softmax
from courseloom.llm.language_id import count_ngrams, fit_language_model
from courseloom.llm.quality import SIGNALS, fit_quality_model, compute_signals
from tests.llm.support import collect_by_doc_id, documents, make_edge_case_rows
from tests.support import index_by_key, collect_rows, read_table_rows


def compute_holdout_accuracy(predictions, labels, prediction_col):
    holdout_ids = [
        doc_id
        for doc_id, row in predictions.items()
        if row["held_out"] and labels.get(doc_id) is not None
    ]
    assert len(holdout_ids) > 200
    return np.mean(
        [
            predictions[doc_id][prediction_col] == labels[doc_id]
            for doc_id in holdout_ids
        ]
    )


def test_quality_model_holdout_accuracy(spark, large_sample_dir):
    result = collect_by_doc_id(queries.quality_scores(spark, large_sample_dir))
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(large_sample_dir, "labels")
    }
    assert compute_holdout_accuracy(result, labels, "predicted") > 0.98
    assert all(0 <= row["score"] <= 1 for row in result.values())
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in result.values())


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(1).uniform(-1, 1, (6_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    models = [
        fit_additive_model(features[:4_000], labels[:4_000], num_pairs)
        for num_pairs in (0, 1)
    ]
    predictions = (model.probability(features[4_000:]) > 0.5 for model in models)
    baseline_accuracy, pairwise_accuracy = (
        np.mean(predicted == labels[4_000:]) for predicted in predictions
    )
    assert baseline_accuracy < 0.6 and pairwise_accuracy > 0.95
    assert models[1].terms[-1].features == (1, 3)


def test_quality_signals_match_known_values():
    rows = compute_signals(pa.array(["Go go go home.\nGo go go home.\nOK 42!", None]))
    signals = dict(zip(SIGNALS, rows[0]))
    expected = {
        "stutters": 0.4,
        "top_word": 0.6,
        "repeated_words": 0.6,
        "repeated_lines": 1 / 3,
    }
    assert {name: signals[name] for name in expected} == pytest.approx(expected)
    assert signals["digits"] == 2 / 36 and not rows[1].any()


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, make_edge_case_rows())
    label_rows = [(-9, 0), (-4, 1), (-3, 1), (-3, 0), (-5, None), (None, 1), (77, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    assert model.additive.intercept == pytest.approx(np.log(2 / 3))
    scores = model.score(docs, carry=["score", "kind"])
    assert scores.columns == ["doc_id", "kind", "score"]
    assert scores.filter("score BETWEEN 0 AND 1").count() == len(make_edge_case_rows())
    assert {
        row.score
        for row in fit_quality_model(docs, labels.limit(0)).score(docs).collect()
    } == {0.5}


def test_language_model_holdout_accuracy_and_calibration(spark, sample_dir):
    result = collect_by_doc_id(queries.language_predictions(spark, sample_dir))
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    accuracy = compute_holdout_accuracy(result, labels, "lang_pred")
    confidence = np.mean([row["score"] for row in result.values() if row["held_out"]])
    assert accuracy > 0.98 and confidence == pytest.approx(accuracy, abs=0.03)


def test_language_model_is_sparse_and_independent_of_partitioning(spark, sample_dir):
    docs = queries.read(spark, sample_dir)
    baseline, repartitioned = (
        fit_language_model(df, 200) for df in (docs, docs.repartition(5, "text"))
    )
    assert (
        np.array_equal(baseline.weights, repartitioned.weights)
        and baseline.temperature == repartitioned.temperature
    )
    assert (
        0
        < baseline.weights.any(axis=0).sum()
        < 0.8 * (baseline.idf < baseline.idf.max()).sum()
    )


def test_language_model_handles_edge_case_rows(spark):
    rows = [
        (1, "aaa aab"),
        (2, "ЖЖЖ жук"),
        (3, "123 !?"),
        (4, "aaaa"),
        (5, "жж"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows, lang=["a", "zh", "digits", *[None] * (len(rows) - 3)])
    model = fit_language_model(docs)
    assert model.languages == ("a", "zh")
    result = collect_rows(model.predict(docs))
    assert len(result) == len(rows)
    predicted = index_by_key(
        [row for row in result if row["doc_id"] in (3, 4, 5, -7, -8, -9)], "doc_id"
    )
    assert [predicted[doc_id]["lang_pred"] for doc_id in (4, 5)] == ["a", "zh"]
    assert {tuple(predicted[doc_id].values())[1:] for doc_id in (3, -7, -8, -9)} == {
        ("und", 0)
    }
    unlabelled = fit_language_model(docs.withColumn("lang", F.lit(None))).predict(docs)
    assert {row["lang_pred"] for row in collect_rows(unlabelled)} == {"und"}


def test_ngrams_do_not_cross_document_boundaries():
    batched = count_ngrams(pa.array(["Abab", "c"]))
    single = count_ngrams(pa.array(["abab"]))
    assert batched.values[: batched.bounds[1]].sum() == 6 + 5 + 4
    assert batched.slots[: batched.bounds[1]].tolist() == single.slots.tolist()


def test_l1_penalty_zeroes_uninformative_feature():
    labels = np.arange(400) % 2
    feature_indices = np.column_stack([labels, np.full(400, 2)]).ravel()
    rows = SparseRows(feature_indices, np.ones(800), np.arange(401) * 2)
    weights = FtrlOptimiser(l1=2).fit(rows, labels, np.arange(400), (2, 3))
    assert (rows.logits(weights).argmax(axis=1) == labels).all() and not weights[
        :, 2
    ].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(size=(5_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5_000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_samples_are_bounded_and_can_be_balanced(spark):
    df = spark.range(20_000).selectExpr("id AS doc_id", "id % 20 = 0 AS rare")
    for balanced, expected_rare_count in ((True, 300), (False, 30)):
        sampled = [
            row.rare for row in bounded_sample(df, "rare", 600, balanced).collect()
        ]
        assert 500 < len(sampled) <= 600 and sum(sampled) == pytest.approx(
            expected_rare_count, rel=0.5
        )
