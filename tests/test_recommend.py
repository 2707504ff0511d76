"""Tests for corpus, hashed feature and random projection results that have no SQL reference."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
)
from courseloom.queries import recommend as queries
from courseloom.queries.inputs import Inputs
from courseloom.recommend.corpus import sample
from courseloom.recommend.projection import (
    CONSERVATIVE_SEARCH_CONFIG,
    CappedSearchConfig,
    assign_buckets,
    build_capped_neighbour_lists,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    course,
    run_reference_query,
    collect_rows,
    read_table_rows,
    write_tables,
)


def test_deduplicates_corpus_by_external_id(spark, data_dir):
    courses = index_by_key(read_table_rows(data_dir, "courses"))
    candidates = defaultdict(list)
    for row in run_reference_query(data_dir, "similarity_corpus"):
        candidates[courses[row["course_id"]]["external_id"]].append(row)
    expected = [
        min(rows, key=lambda row: row["course_id"])
        | {"external_id": key, "candidates": len(rows)}
        for key, rows in candidates.items()
        if key is not None
    ]
    assert_same_rows(
        collect_rows(queries.dedupe_corpus_by_id(spark, data_dir)), expected
    )


def test_sample_is_uniform_and_deterministic(spark, large_sample_dir):
    corpus = index_by_key(run_reference_query(large_sample_dir, "similarity_corpus"))
    sampled = index_by_key(collect_rows(queries.sample_corpus(spark, large_sample_dir)))
    assert len(sampled) == 500 and all(
        corpus[key] == row for key, row in sampled.items()
    )
    counts = Counter(
        4 * n // len(corpus) for n, key in enumerate(sorted(corpus)) if key in sampled
    )
    assert all(abs(counts[quartile] - 125) < 40 for quartile in range(4))

    shuffled_df = queries.similarity_corpus(spark, large_sample_dir).repartition(
        5, "text"
    )
    assert index_by_key(collect_rows(sample(shuffled_df, 500))) == sampled
    assert index_by_key(collect_rows(sample(shuffled_df, 500, seed=1))) != sampled
    assert sample(shuffled_df, 10**6).count() == len(corpus)


def test_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    for row in read_table_rows(data_dir, "courses"):
        parts = [
            row["short_description"] or "",
            *(k for k in row["keywords"] or [] if k is not None),
        ]
        if language := (row["language"] or "").strip(" ").lower():
            lengths[language].append(
                len(re.sub(r"(?a)\s+", " ", " ".join(parts).strip(" ")))
            )
    profile = index_by_key(
        collect_rows(queries.approx_text_length_quantiles(spark, data_dir)), "language"
    )
    assert set(profile) == set(lengths)
    for language, row in profile.items():
        ordered, size = sorted(lengths[language]), len(lengths[language])
        assert (row["courses"], row["too_short"]) == (
            size,
            sum(length < 80 for length in ordered),
        )
        for pct in (10, 50, 90, 99):
            allowed = [
                n
                for rank, n in enumerate(ordered, 1)
                if abs(rank - size * pct / 100) <= 1
            ]
            assert row[f"p{pct}"] in allowed


def test_hashed_features_match_mllib_pipeline(spark, data_dir):
    stop_words = [row["word"] for row in read_table_rows(data_dir, "stop_words")]
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"\w\w+", gaps=False
        ),
        StopWordsRemover(inputCol="words", outputCol="kept", stopWords=stop_words),
        HashingTF(inputCol="kept", outputCol="counts"),
        IDF(inputCol="counts", outputCol="raw"),
        Normalizer(inputCol="raw", outputCol="unit"),
    ]
    corpus = queries.similarity_corpus(spark, data_dir)
    vectors = (
        Pipeline(stages=stages).fit(corpus).transform(corpus).filter("size(kept) >= 5")
    )
    expected = [
        {
            "course_id": row.course_id,
            "slot": slot,
            "tf": int(tf),
            "weight": float(row.unit[slot]),
        }
        for row in vectors.collect()
        for slot, tf in zip(row.counts.indices.tolist(), row.counts.values)
    ]
    assert_same_rows(
        collect_rows(queries.hashed_tfidf_features(spark, data_dir)), expected
    )


def split_buckets_at_cap(bucket_rows, cap):
    buckets = defaultdict(list)
    for row in sorted(bucket_rows, key=lambda row: (row["course_id"], row["table_no"])):
        buckets[row["language"], row["bucket"]].append(row)
    return [(rows[:cap], rows[cap:]) for rows in buckets.values()]


def test_lsh_buckets_retain_first_rows_up_to_cap(spark, sample_dir):
    rows = collect_rows(queries.lsh_buckets(spark, sample_dir))
    featurised = index_by_key(run_reference_query(sample_dir, "true_nearest_courses"))
    assert sorted((row["course_id"], row["table_no"]) for row in rows) == [
        (course_id, table) for course_id in sorted(featurised) for table in (0, 1)
    ]
    assert {row["bucket"] for row in rows} == {-1, 0} and not all(
        row["kept"] for row in rows
    )
    for retained, dropped in split_buckets_at_cap(rows, 200):
        assert [row["kept"] for row in retained + dropped] == [True] * len(retained) + [
            False
        ] * len(dropped)
        assert {row["bucket_rows"] for row in retained + dropped} == {
            len(retained + dropped)
        }


def test_lsh_collision_rate_matches_angular_similarity(spark):
    angles = {"same": 0.0, "copy": 0.0, "near": 0.5, "square": math.pi / 2}
    vectors = spark.createDataFrame(
        [
            (name, "en", (["x", "y"], [math.cos(a), math.sin(a)]))
            for name, a in angles.items()
        ],
        "course_id string, language string,"
        " vector struct<terms array<string>, weights array<double>>",
    )
    rows = collect_rows(assign_buckets(vectors, CappedSearchConfig(hash_tables=1000)))
    buckets = {(row["course_id"], row["table_no"]): row["bucket"] for row in rows}
    for name, angle in angles.items():
        collisions = sum(
            buckets[name, table] == buckets["same", table] for table in range(1000)
        )
        assert collisions / 1000 == pytest.approx(
            1 - angle / math.pi, abs=0.05 if angle else 0
        )


@pytest.mark.parametrize(
    "search", [None, CappedSearchConfig(hash_tables=3, bucket_cap=150, candidate_cap=3)]
)
def test_neighbour_lists_are_exact_within_capped_buckets(spark, sample_dir, search):
    vectors = Inputs(spark, sample_dir).features().vectors
    if search:
        result = build_capped_neighbour_lists(vectors, search)
    else:
        search = CONSERVATIVE_SEARCH_CONFIG
        result = queries.similar_courses_capped(spark, sample_dir)
    splits = split_buckets_at_cap(
        collect_rows(assign_buckets(vectors, search)), search.bucket_cap
    )
    buckets = [sorted({row["course_id"] for row in retained}) for retained, _ in splits]
    candidate_pairs = {pair for bucket in buckets for pair in combinations(bucket, 2)}
    neighbours = defaultdict(list)
    for pair in run_reference_query(sample_dir, "similar_pairs_exact"):
        if (pair["src"], pair["dst"]) in candidate_pairs and pair[
            "score"
        ] >= search.min_cosine:
            neighbours[pair["src"]].append((pair["score"], pair["dst"]))
            neighbours[pair["dst"]].append((pair["score"], pair["src"]))

    actual = index_by_key(collect_rows(result))
    assert len(actual) == vectors.count() and neighbours
    for course_id, row in actual.items():
        ranked = sorted(neighbours[course_id], key=lambda entry: (-entry[0], entry[1]))
        top_k = sorted(ranked[: min(search.k, search.candidate_cap)], reverse=True)
        assert list(zip(row["scores"], row["similar_ids"])) == top_k
        assert row["compared"] == any(course_id in bucket for bucket in buckets)


def test_capped_search_recall(spark, sample_dir):
    capped = index_by_key(
        collect_rows(queries.similar_courses_capped(spark, sample_dir))
    )
    true_counts, found_counts = Counter(), Counter()
    for row in run_reference_query(sample_dir, "similar_courses_exact"):
        capped_row = capped[row["course_id"]]
        true_counts[capped_row["language"]] += len(row["similar_ids"])
        found_counts[capped_row["language"]] += len(
            set(row["similar_ids"]) & set(capped_row["similar_ids"])
        )
    report = index_by_key(
        collect_rows(queries.capped_search_recall(spark, sample_dir)), "language"
    )
    assert {
        language: row["true_entries"] for language, row in report.items()
    } == true_counts
    assert {
        language: row["found_entries"] for language, row in report.items()
    } == found_counts


def test_texts_with_only_zero_idf_terms_have_no_neighbours(spark, tmp_path):
    courses = [
        course(number, short_description="one two three four five " * 4)
        for number in range(3)
    ]
    data_dir = write_tables(tmp_path, courses=courses)
    assert {
        row["weight"] for row in collect_rows(queries.tfidf_features(spark, data_dir))
    } == {0}
    assert [
        row["scores"] for row in collect_rows(queries.similar_courses(spark, data_dir))
    ] == [[]] * 3
