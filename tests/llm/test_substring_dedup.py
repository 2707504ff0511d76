"""Test recompression-based substring deduplication against brute-force window counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courseloom.llm import packets
from courseloom.llm.arrays import combine
from courseloom.llm.recompression import window_anchors
from courseloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
    split_words,
)

symbol_lists = st.lists(st.integers(0, 3), max_size=60)


def compute_anchors(words, width):
    hashes, anchor_indices = window_anchors(
        combine(np.array(words, np.uint64), 7), width
    )
    return hashes[anchor_indices], anchor_indices


@settings(max_examples=400, deadline=None)
@given(passage=symbol_lists.filter(bool), contexts=st.tuples(*[symbol_lists] * 4))
def test_window_anchor_is_independent_of_context(passage, contexts):
    anchors = {
        compute_anchors(prefix + passage + suffix, len(passage))[0][len(prefix)]
        for prefix, suffix in (contexts[:2], contexts[2:], ([], []))
    }
    assert len(anchors) == 1


def test_anchor_count_is_much_lower_than_window_count():
    _, anchor_indices = compute_anchors(np.random.default_rng(0).zipf(1.2, 20_000), 35)
    assert len(set(anchor_indices)) < 20_000 / 4


def find_duplicates_brute_force(texts, width):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    windows = {
        doc_id: [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    for doc_id, words in words_by_doc.items():
        starts = [
            start for start, window in enumerate(windows[doc_id]) if counts[window] > 1
        ]
        yield doc_id, words, {
            start + offset for start in starts for offset in range(width)
        }


@pytest.mark.parametrize("width", [1, 12, 35])
def test_removes_exactly_the_duplicate_windows(
    spark, nothing_is_small, monkeypatch, width
):
    monkeypatch.setattr(packets, "BLOCK_BYTES", 4_000)
    rng = random.Random(width)
    passage = generate_text("shared", 80).split()
    prefix_lengths = range(30, 80, 4)
    texts = [
        f"{generate_text(n, 40)} {' '.join(passage[:n])}\n{generate_text(-n, 9)} end{n}"
        for n in prefix_lengths
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    texts += [
        "z " * width,
        "y " * (width + 1),
        "p q r " * 30,
        *[generate_text("copied", 50)] * 30,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]

    result = collect_by_doc_id(remove_repeated_passages(documents(spark, rows), width))
    assert result.keys() == get_texts_by_id(rows).keys()
    for doc_id, words, removed_indices in find_duplicates_brute_force(
        get_texts_by_id(rows), width
    ):
        row = result[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed_indices))
        assert row["text"] == " ".join(
            word for n, word in enumerate(words) if n not in removed_indices
        )
        assert {
            n for span in row["repeats"] for n in range(*span.values())
        } == removed_indices
