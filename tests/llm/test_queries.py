"""Test the queries against their reference SQL definitions."""

import duckdb
import pyarrow.parquet as pq
import pytest

from courseloom.llm import queries
from courseloom.llm.definitions import get_sql_definition
from tests.support import assert_same_rows

QUERIES_WITH_SQL = [
    "exact_dedup",
    "substring_dedup",
    "benchmark_contamination",
    "near_duplicates",
]

EXPECTED_COLUMNS = {
    "line_dedup": "text:string n_lines:bigint n_removed:bigint removed_lines:array<int>",
    "language_model_scores": (
        "held_out:boolean n_tokens:bigint n_known:bigint train_tokens:bigint base_score:double"
        " score:double"
    ),
    "exact_dedup": "keep_id:bigint group_size:bigint kept:boolean text_sha256:string",
    "quality_scores": "held_out:boolean score:double predicted:int",
    "language_predictions": "held_out:boolean lang_pred:string score:double",
    "personal_data": (
        "n_email:bigint n_ip:bigint n_card:bigint n_phone:bigint base_sha256:string spans:string"
        " sanitised_sha256:string"
    ),
    "substring_dedup": "n_words:bigint n_removed:bigint kept_sha256:string",
    "bpe_round_trip": "n_tokens:bigint ids_sha256:string decoded_sha256:string",
    "benchmark_contamination": (
        "n_words:bigint n_hit:bigint n_items:bigint items_sha256:string contaminated:boolean"
    ),
    "near_duplicates": "n_shingles:bigint component_id:bigint",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(get_sql_definition(name)).to_arrow_table()
    result = getattr(queries, name)(spark, sample_dir).toArrow()
    assert result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist())
