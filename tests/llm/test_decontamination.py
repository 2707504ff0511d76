"""The broadcast scan against looking every window up in a dictionary."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from courseloom.llm import arrays, decontamination
from courseloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from tests.llm.support import ascii_lower, documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

# Made-up benchmark items.
QUESTION = "What is the sum of 12 and 30, if Größe stays the same on both sides of it?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, f"Think first. {QUESTION}"),
    (11, "Name one river"),
    (None, "an item without an id"),
    (12, "?!"),
    (13, None),
    (14, generate_text("item", 60)),
]
DOCUMENT_ROWS = [
    (
        1,
        f"{generate_text(1, 20)} {QUESTION.upper().replace('GRÖSSE', 'GRöße')} {generate_text(2, 20)}",
    ),
    (2, f"{generate_text(3, 57)} name_one-river"),
    (3, f"{generate_text(3, 58)} name one river"),
    (4, " ".join(QUESTION.split()[:12])),
    (5, f"{generate_text('item', 60)[40:200]}. An item without an id, name one"),
    (6, "river"),
    *make_edge_case_rows(),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_contamination_brute_force(rows, items):
    windows = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            windows[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in rows:
        words, hit, found = tokenize(text), set(), set()
        for width in set(map(len, windows)):
            for start in range(len(words) - width + 1):
                if (window := tuple(words[start : start + width])) in windows:
                    hit.update(range(start, start + width))
                    found |= windows[window]
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(hit),
            "item_ids": sorted(map(str, found - {None})),
            "contaminated": bool(hit) and 20 * len(hit) >= len(words),
        }


def benchmark(spark, items=BENCHMARK_ITEMS):
    ids = [item[0] for item in items]
    texts = [item[1] for item in items]
    columns = {
        "item_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("max_bytes", [decontamination.MAX_BROADCAST_BYTES, 500])
def test_hits_equal_brute_force_in_one_part_or_several(spark, max_bytes):
    docs = documents(spark, DOCUMENT_ROWS)
    found = find_contamination(docs, benchmark(spark), max_broadcast_bytes=max_bytes)
    assert_same_rows(
        collect_rows(found.drop("spans")),
        list(find_contamination_brute_force(DOCUMENT_ROWS, BENCHMARK_ITEMS)),
    )


def test_colliding_hashes_are_told_apart(spark, monkeypatch):
    def weak_hashes(values, width):
        return np.zeros(max(len(values) - width + 1, 0), np.uint64)

    monkeypatch.setattr(arrays, "window_hashes", weak_hashes)
    monkeypatch.setattr(weak_hashes, "__module__", arrays.__name__)
    found = find_contamination(documents(spark, DOCUMENT_ROWS[:6]), benchmark(spark))
    assert_same_rows(
        collect_rows(found.drop("spans")),
        list(find_contamination_brute_force(DOCUMENT_ROWS[:6], BENCHMARK_ITEMS)),
    )


def test_an_empty_benchmark_hits_nothing(spark):
    found = find_contamination(documents(spark, DOCUMENT_ROWS), benchmark(spark, []))
    assert_same_rows(
        collect_rows(found.drop("spans")),
        list(find_contamination_brute_force(DOCUMENT_ROWS, [])),
    )


def test_removing_documents_or_spans(spark):
    docs = documents(
        spark,
        [
            *DOCUMENT_ROWS[1:3],
            (7, "É! Name one, RIVER. Then name one river"),
            (8, None),
        ],
    )
    assert_same_rows(
        collect_rows(drop_contaminated(docs, benchmark(spark))),
        [{"doc_id": 3, "text": DOCUMENT_ROWS[2][1]}, {"doc_id": 8, "text": None}],
    )
    cut = remove_benchmark_spans(docs, benchmark(spark)).filter("doc_id > 6")
    assert sorted(map(tuple, cut.collect())) == [(7, 6, "É! . Then "), (8, 0, "")]
