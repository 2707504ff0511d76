"""Tests for the shuffle volume of the ML models."""

import numpy as np
import pyarrow as pa

from courseloom.learning import gaps
from courseloom.operators import term_blocks
from courseloom.operators.kmeans import spherical_kmeans
from courseloom.operators.term_blocks import TermBlocks
from tests.support import assert_same_rows, course, create_df, collect_rows
from tests.volume import stages_of


def test_weights_are_not_shuffled_per_term_occurrence(spark, nothing_is_small):
    def make_course(index):
        group_id = index % 2
        text = " ".join(f"word{group_id}x{word}" for word in range(20))
        keywords = [f"keyword {10 * group_id + keyword}" for keyword in range(10)]
        return course(index, title="", short_description=text, keywords=keywords)

    courses_df = create_df(spark, "courses", map(make_course, range(600)))
    with stages_of(spark) as stages:
        rows = collect_rows(gaps.suggest_keywords(courses_df).courses)
    assert len(rows) == 600 and all(
        row["predicted"] == row["known"][:3] for row in rows
    )
    assert max(stage.rows for stage in stages) < 600 * 20 / 2


def test_common_term_is_replicated_at_most_once_per_core_at_scale(spark):
    terms_expr = "CAST(sequence(1, 500) AS array<string>) AS terms"
    docs_df = spark.range(5_000).selectExpr(
        "id", terms_expr, "array_repeat(1, 500) AS values"
    )
    blocks = TermBlocks.deal(docs_df, "id", 1)
    assert blocks.needed.count() <= 500 * spark.sparkContext.defaultParallelism

    model_df = spark.range(1, 501).selectExpr(
        "string(id) AS term", "array(double(id)) AS sums"
    )
    sums_df, _ = blocks.add_up(
        blocks.sums_by_term(model_df, lambda block: block.model), power=1
    )
    expected = [{"term": str(term), "sums": [5_000.0 * term]} for term in range(1, 501)]
    assert_same_rows(collect_rows(sums_df), expected)


def test_clusters_are_independent_of_block_and_slice_sizes(spark, monkeypatch):
    rng = np.random.default_rng(8)
    terms_per_doc = (
        rng.choice(12, 4, replace=False) + 10 * (index % 3) for index in range(200)
    )
    vectors = [
        {"terms": list(map(str, terms)), "weights": [0.5] * 4}
        for terms in terms_per_doc
    ]
    points_df = spark.createDataFrame(pa.table({"id": range(200), "vector": vectors}))
    expected = collect_rows(spherical_kmeans(points_df, "id", 3))
    monkeypatch.setattr(term_blocks, "BLOCK_ENTRIES", 70)
    monkeypatch.setattr(term_blocks, "SLICE_ENTRIES", 10)
    assert_same_rows(collect_rows(spherical_kmeans(points_df, "id", 3)), expected)


def test_aggregation_pass_does_not_shuffle_documents(spark):
    docs_df = spark.range(2_000).selectExpr(
        "id", "array('a') AS terms", "array(1) AS values"
    )
    blocks = TermBlocks.deal(docs_df, "id", 1)
    model_df = spark.range(1).selectExpr("'a' AS term", "array(2D) AS sums")
    with stages_of(spark) as stages:
        _, totals = blocks.add_up(
            blocks.sums_by_term(model_df, lambda block: block.model), power=1
        )
    assert totals.tolist() == [4_000]
    assert sum(stage.rows for stage in stages) < 1_000
