"""Shared test helpers: synthetic corpora and pure-Python reference text processing."""

import hashlib
import random
import re
import string

import pyarrow as pa

from tests.support import index_by_key, collect_rows

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = "score count lines spans words repeats shard keep_id ids n_words kind start lang_pred"


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed, num_words, vocabulary=5_000):
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def make_edge_case_rows():
    """Return rows with null, empty, blank, very long and non-ASCII text, and null and duplicate IDs."""
    return [
        (-9, None),
        (-8, ""),
        (-7, " \t\r\n\v\f"),
        (-6, "Ünï code 世界 \U0001f600 İ ǅ\x00\x1f\x85"),
        (-5, "One"),
        (-4, generate_text("long", 120_000, vocabulary=200_000)),
        (-3, "a repeated row"),
        (-3, "a repeated row"),
        (-2, "a lesser text under one id"),
        (-2, "the greater text under one id"),
        (None, "a row without an id"),
        (2**63 - 1, "x" * 5_000),
    ]


def documents(spark, rows, partitions=3, **extra_columns):
    """Create a DataFrame of (doc_id, text) rows, plus `extra_columns` and `CONFLICTING_COLUMNS`."""
    table = {
        **{
            name: pa.array(["other"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS.split()
        },
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(table)).repartition(partitions, "doc_id")


def get_texts_by_id(rows):
    """Map each non-null ID to its greatest text, as the document comparison operators do."""
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted_rows)


def collect_by_doc_id(df):
    return index_by_key(collect_rows(df), "doc_id")
