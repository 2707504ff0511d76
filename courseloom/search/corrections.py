"""Spelling corrections and prefix completions for query terms missing from the index.

Candidates come from an equi-join on blocking keys, which avoids comparing each term with the whole
vocabulary. Completions join on prefixes. Misspellings join on deletion variants of their prefixes
(symmetric delete): two words within n edits become equal after deleting up to n characters from
each, and so do their prefixes.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.operators.joins import skew_join, tiled_join
from courseloom.operators.ranking import top_k
from courseloom.search.matching import SearchableCatalog, search_terms
from courseloom.serving.filters import no_filters
from courseloom.sources.scratch import materialize

MAX_SUGGESTIONS = 5
MAX_EDIT_DISTANCE = 2

# Number of leading characters used to build join keys. Affects performance only, not results.
PREFIX_LENGTH = 10


def suggest_corrections(
    requests: DataFrame,
    catalog: SearchableCatalog,
    k: int = MAX_SUGGESTIONS,
    max_distance: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Return up to `k` suggestions per wanted term missing from the index, with its request count.

    Completions rank first, then lowest edit distance, highest document frequency, and finally
    alphabetical order.
    """
    vocabulary = catalog.entries.groupBy(F.col("term").alias("suggestion")).agg(
        F.count("*").alias("df")
    )
    vocabulary = materialize(vocabulary, "index-terms")
    query_terms = _count_query_terms(requests, catalog)
    unknown_terms = materialize(
        query_terms.join(vocabulary, F.expr("term = suggestion"), "left_anti"),
        "unknown",
    )

    term_variants = unknown_terms.withColumn(
        "key", F.explode(_deletion_variants("term", max_distance))
    )
    prefixes = F.array(
        *(F.substring("suggestion", 1, end + 1) for end in range(PREFIX_LENGTH))
    )
    join_keys = F.array_union(_deletion_variants("suggestion", max_distance), prefixes)
    pairs = tiled_join(
        vocabulary.withColumn("key", F.explode(join_keys)),
        term_variants,
        "key",
        ["suggestion"],
    )

    is_completion = F.startswith("suggestion", "term")
    candidates = (
        pairs.filter(
            is_completion | (F.levenshtein("term", "suggestion", max_distance) >= 0)
        )
        .drop("key")
        .distinct()
        .withColumn("completes", is_completion)
        .withColumn("distance", F.levenshtein("term", "suggestion").cast("long"))
    )
    sort_order = [F.desc("completes"), "distance", F.desc("df"), "suggestion"]
    return top_k(candidates, ["term"], sort_order, k).select(
        "term", "position", "suggestion", "completes", "distance", "df", "requests"
    )


def _count_query_terms(requests: DataFrame, catalog: SearchableCatalog) -> DataFrame:
    """Count the distinct requests for each wanted term."""
    request_count = F.count_distinct("request_id").alias("asked")
    query_counts = requests.filter("q != ''").groupBy("q").agg(request_count)
    searches = materialize(
        query_counts.withColumn("search_id", F.col("q")), "search-texts"
    )
    terms = search_terms(searches.withColumn("filters", no_filters()), catalog.analyzer)
    terms_with_counts = skew_join(
        terms.filter("wanted"), searches.drop("q"), "search_id"
    )
    return terms_with_counts.groupBy("term").agg(F.sum("asked").alias("requests"))


def _deletion_variants(word_col: str, max_deletions: int) -> Column:
    """Return all variants of the PREFIX_LENGTH prefix with up to `max_deletions` deletions."""
    variants = []
    for num_deletions in range(max_deletions + 1):
        for positions in combinations(range(1, PREFIX_LENGTH + 1), num_deletions):
            bounds = zip((0, *positions), (*positions, PREFIX_LENGTH + 1))
            substrings = (
                f"substr({word_col}, {start + 1}, {end - start - 1})"
                for start, end in bounds
            )
            variants.append(f"concat({', '.join(substrings)})")
    return F.expr(f"array_distinct(array({', '.join(variants)}))")
