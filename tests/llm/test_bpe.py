"""Test that BPE encoding matches tiktoken and round-trips losslessly."""

import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from courseloom.llm import bpe
from courseloom.llm.queries import bpe_round_trip, load_multilingual_vocabulary
from tests.llm.support import documents, make_edge_case_rows, sha256
from tests.support import assert_same_rows, collect_rows, read_table_rows

WHITESPACE_CHARS = " \n\t\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\x1c"
EDGE_CASE_CHARS = WHITESPACE_CHARS + "'stlI1٣.!é\N{COMBINING ACUTE ACCENT}世\U0001f600"


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe._Codec(vocabulary.ranks, vocabulary.merges(), vocabulary.pattern)


def build_tiktoken_encoder(vocabulary):
    encoding_kwargs = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
    }
    return tiktoken.Encoding(
        "test", special_tokens={}, **encoding_kwargs
    ).encode_ordinary


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoder(vocabulary)


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, library):
    long_word = "".join(random.Random(1).choices("abcdefghé世", k=30_000))
    texts = [
        "It's  <|endoftext|>\n\n we'll   see ",
        " " * 700,
        "a" * 256,
        "a" * 257,
        long_word,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    encoded = bpe.encode(documents(spark, rows), vocabulary, carry=["ids", "kind"])
    assert_same_rows(
        collect_rows(encoded),
        [
            {"doc_id": doc_id, "kind": "other", "ids": library(text or "")}
            for doc_id, text in rows
        ],
    )
    assert_same_rows(
        collect_rows(bpe.decode(encoded, vocabulary)),
        [{"doc_id": doc_id, "decoded": (text or "").encode()} for doc_id, text in rows],
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=6))
def test_whitespace_and_contraction_tokens_match_tiktoken(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_supports_shuffled_ranks_and_custom_pattern(monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_REMEMBERED_WORDS", 20)
    rng = random.Random(2)
    multibyte_tokens = sorted(
        {"".join(rng.choices("ab ", k=rng.randint(2, 5))) for _ in range(120)}
    )
    rng.shuffle(multibyte_tokens)
    tokens = [bytes([value]) for value in range(256)] + [
        token.encode() for token in multibyte_tokens
    ]
    shuffled_vocab = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(tokens)}, r"[^,]+|,"
    )
    codec = bpe._Codec(
        shuffled_vocab.ranks, shuffled_vocab.merges(), shuffled_vocab.pattern
    )
    for length in (4, 40, 40, 400):
        texts = ["".join(rng.choices("ab ", k=length)) + ",ab" for _ in range(30)]
        expected = list(map(build_tiktoken_encoder(shuffled_vocab), texts))
        assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_round_trip_query_digests_match_tiktoken(spark, sample_dir, library):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(row["text"]),
        }
        for row in read_table_rows(sample_dir, "documents")
        for ids in [library(row["text"])]
    ]
    assert_same_rows(collect_rows(bpe_round_trip(spark, sample_dir)), expected)


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark, vocabulary):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(
            spark.sql("SELECT 1 AS doc_id, array(1, 99999) AS ids"), vocabulary
        ).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
