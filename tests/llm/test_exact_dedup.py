"""Test sort-based exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict

import pytest

from courseloom.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    sha256,
    get_texts_by_id,
)
from tests.support import assert_same_rows, collect_rows, session_setting


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_finds_duplicates_across_partitions_and_batches(
    spark, nothing_is_small, keep, choose
):
    common_prefix = "The same long beginning, " * 5
    variants = [
        "Hot",
        "hOT",
        "hot",
        "É",
        "é",
        "hot ",
        f"{common_prefix}a",
        f"{common_prefix}B",
    ]
    rows = [
        (n, variants[n % 11] if n % 11 < 8 else f"only {n}") for n in range(400)
    ] + make_edge_case_rows()
    groups = defaultdict(list)
    for doc_id, text in get_texts_by_id(rows).items():
        groups[ascii_lower(text)].append(doc_id)
    expected = [
        {
            "doc_id": doc_id,
            "keep_id": choose(ids),
            "group_size": len(ids),
            "kept": doc_id == choose(ids),
            "text_sha256": sha256(text),
        }
        for text, ids in groups.items()
        for doc_id in ids
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_same_rows(
            collect_rows(find_exact_duplicates(documents(spark, rows), keep)), expected
        )


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(documents(spark, []), keep="first")
