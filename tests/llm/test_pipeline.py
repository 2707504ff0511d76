"""Test the pipeline stages on injected documents, edge cases and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_table_rows
from tests.volume import stages_of


def test_pipeline_drops_bad_documents_and_tokenises_clean_ones(
    spark, sample_dir, tmp_path
):
    rows, benchmark_rows = read_table_rows(sample_dir, "documents"), read_table_rows(
        sample_dir, "benchmark"
    )
    words = sorted(
        {word for row in rows if row["lang"] == "en" for word in row["text"].split()}
    )
    clean_text = " ".join(words[-9_000::30])
    injected_texts = {
        "clean": clean_text,
        "no letters": "12345 !!!",
        "null": None,
        "exact copy": clean_text.upper(),
        "near copy": f"{clean_text} and a few more words",
        "leak": f"{' '.join(words[-8_999::300])} {benchmark_rows[0]['text']}",
    }
    ids = {name: 10_000 + index for index, name in enumerate(injected_texts)}
    rows += [
        {"doc_id": ids[name], "text": text, "lang": "en"}
        for name, text in injected_texts.items()
    ]
    for name, table_rows in (("documents", rows), ("benchmark", benchmark_rows)):
        pq.write_table(pa.Table.from_pylist(table_rows), tmp_path / f"{name}.parquet")

    result = collect_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert [name for name in injected_texts if ids[name] in result] == ["clean"]
    assert 0.8 * len(rows) < len(result) < 0.93 * len(rows)
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"])
        for row in result.values()
    )


EXPECTED_EDGE_CASE_ROW_COUNTS = {
    "language_id": 9,
    "exact_dedup": 8,
    "jaccard_join": 9,
    "decontamination": 12,
    "bpe": 12,
}


@pytest.mark.parametrize(
    "name, stage", PIPELINE_STAGES, ids=[name for name, _ in PIPELINE_STAGES]
)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    nulls = [None] * len(make_edge_case_rows())
    docs_df = documents(
        spark, make_edge_case_rows(), lang=["en"] * len(nulls), source=nulls
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    for input_df, expected_count in (
        (docs_df, EXPECTED_EDGE_CASE_ROW_COUNTS[name]),
        (docs_df.limit(0), 0),
    ):
        result_df = stage(spark, input_df, sample_dir)
        added_columns = ["ids", "n_tokens", "round_trip"] if name == "bpe" else []
        assert result_df.columns == [*DOCUMENT_COLUMNS, *added_columns]
        assert len(result_df.collect()) == expected_count


@pytest.mark.parametrize("name", ["exact_dedup", "jaccard_join"])
def test_drops_duplicates_without_shuffling_text(
    spark, sample_dir, nothing_is_small, name
):
    docs_df = documents(
        spark, [(n, generate_text(n % 30, 40)) for n in range(40)]
    ).localCheckpoint()
    deduplicated_df = dict(PIPELINE_STAGES)[name](spark, docs_df, sample_dir)
    with stages_of(spark) as stages:
        assert sorted(collect_by_doc_id(deduplicated_df)) == list(range(30))
    assert sum(stage.shuffled_bytes for stage in stages) == 0
