"""Test the partitioned Katz backoff model against a recursive in-memory reference."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from courseloom.llm import packets
from courseloom.llm.katz import (
    FALLBACK_DISCOUNT,
    RELIABLE_DISCOUNT,
    KatzModel,
    fit_katz,
    good_turing_discounts,
)
from courseloom.llm.queries import language_model_scores
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
    split_words,
)
from tests.support import collect_rows
from tests.volume import stages_of

BEGIN, END, UNKNOWN = " begin", " end", " unknown"


def extract_ngrams(text, order):
    tokens = [BEGIN] * (order - 1) + split_words(ascii_lower(text)) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.following = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in extract_ngrams(text, order)):
            for start in range(order):
                self.following[ngram[start:-1]][ngram[-1]] += 1
        count_of_counts = defaultdict(Counter)
        for context, word_counts in self.following.items():
            count_of_counts[len(context)].update(word_counts.values())
        self.discounts = {
            length: good_turing_discounts(count_of_counts[length], 5)
            for length in count_of_counts
        }
        self.weight = cache(self.weight)

    def probability(self, context, word):
        word_counts = self.following.get(context)
        if not word_counts:
            return self.probability(context[1:], word)
        if word in word_counts:
            return self.kept(context, word_counts[word]) / self.weight(context)[0]
        return self.weight(context)[1] * (
            self.probability(context[1:], word) if context else 1
        )

    def kept(self, context, count):
        return count - self.discounts[len(context)][min(count, 6)]

    def weight(self, context):
        word_counts = self.following[context]
        total = word_counts.total()
        backoff_mass = (
            1
            - math.fsum(self.kept(context, count) for count in word_counts.values())
            / total
        )
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in word_counts)
            if context
            else 0
        )
        return total, backoff_mass / (1 - lower_order_mass)


def test_good_turing_discounts_match_formula_or_use_fallback():
    count_of_counts = {1: 1000, 2: 300, 3: 100}
    discount_ratios = [(2 * 300 / 1000 - 0.3) / 0.7, (3 * 100 / 600 - 0.3) / 0.7]
    expected = [
        0,
        1 - discount_ratios[0],
        2 - 2 * discount_ratios[1],
        RELIABLE_DISCOUNT,
    ]
    assert good_turing_discounts(count_of_counts, 2) == pytest.approx(expected)
    for degenerate_counts in ({}, {2: 5}, {1: 1, 2: 50, 3: 90}):
        assert set(good_turing_discounts(degenerate_counts, 2)[1:-1]) == {
            FALLBACK_DISCOUNT
        }


@pytest.mark.parametrize("order, frequent_words", [(1, 0), (2, 1000), (3, 25), (4, 25)])
def test_scores_match_normalised_reference_model(
    spark, monkeypatch, order, frequent_words
):
    monkeypatch.setattr(packets, "BLOCK_BYTES", 8_000)
    train_rows = [
        (n, generate_text(n % 90, 150, vocabulary=3_000)) for n in range(100)
    ] + make_edge_case_rows()[:5]
    eval_rows = [
        (1_000 + n, generate_text(-n, 40).upper()) for n in range(85, 110)
    ] + make_edge_case_rows()
    reference = ReferenceKatzModel(get_texts_by_id(train_rows).values(), order)
    word_counts = reference.following[()]
    for context in [*list(reference.following)[:12], (UNKNOWN,) * (order - 1)]:
        probabilities = [
            reference.probability(context, word) for word in (*word_counts, UNKNOWN)
        ]
        assert math.fsum(probabilities) == pytest.approx(1, abs=1e-12)

    model = fit_katz(
        documents(spark, train_rows * 2), order, max_frequent_words=frequent_words
    )
    assert (model.summary.tokens, model.summary.vocabulary) == (
        word_counts.total(),
        len(word_counts),
    )
    expected = []
    smoothed_total = word_counts.total() + len(word_counts) + 1
    for doc_id, text in eval_rows:
        ngrams = extract_ngrams(text, order)
        base_score = math.fsum(
            math.log10((word_counts[ngram[-1]] + 1) / smoothed_total)
            for ngram in ngrams
        )
        score = math.fsum(
            math.log10(reference.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        expected.append(
            (
                doc_id,
                len(ngrams),
                sum(ngram[-1] in word_counts for ngram in ngrams),
                base_score,
                score,
            )
        )
    result = model.score(documents(spark, eval_rows)).collect()
    sorted_rows = sorted(map(tuple, result), key=str), sorted(expected, key=str)
    for row, expected_row in zip(*sorted_rows, strict=True):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_empty_model_assigns_probability_one(spark):
    (row,) = collect_rows(
        fit_katz(documents(spark, [])).score(documents(spark, [(1, "two words")]))
    )
    assert row == {
        "doc_id": 1,
        "n_tokens": 3,
        "n_known": 0,
        "base_score": 0,
        "score": 0,
    }


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs_df = documents(spark, [(n, generate_text(n, 60)) for n in range(20)])
    model = fit_katz(docs_df.filter("doc_id < 15"), order=2)
    model.save(str(tmp_path / "model"))
    loaded = KatzModel.load(spark, str(tmp_path / "model"))
    assert sorted(loaded.score(docs_df).collect()) == sorted(
        model.score(docs_df).collect()
    )


def test_query_uses_trigram_model(spark, tmp_path):
    texts = {n: generate_text(n, 60, vocabulary=50) for n in range(30)}
    documents(spark, list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_rows(language_model_scores(spark, str(tmp_path)))
    reference = ReferenceKatzModel(
        [texts[row["doc_id"]] for row in rows if not row["held_out"]], order=3
    )
    expected = {
        n: math.fsum(
            math.log10(reference.probability(ngram[:-1], ngram[-1]))
            for ngram in extract_ngrams(text, 3)
        )
        for n, text in texts.items()
    }
    assert {row["doc_id"]: row["score"] for row in rows} == pytest.approx(
        expected, rel=1e-9
    )


def test_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    rows = collect_rows(language_model_scores(spark, sample_dir))
    held_out = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_known"] for row in rows if not row["held_out"])
    }


def test_trigram_model_and_shuffle_bytes_per_token_are_bounded(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 1_000)) for n in range(100)]
    ).localCheckpoint()
    model = fit_katz(docs_df)
    with stages_of(spark) as stages:
        assert len(model.score(docs_df).collect()) == 100
    assert (
        sum(len(row.packet) for row in model.tables.collect())
        < 6 * model.summary.tokens
    )
    assert sum(stage.shuffled_bytes for stage in stages) < 14 * model.summary.tokens
