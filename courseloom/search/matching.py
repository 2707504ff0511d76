"""Search matching and relevance scoring.

A query consists of plain words, "phrases" and -excluded words. A course matches if it contains at
least one wanted term, no excluded term and every phrase, and passes the search's filters.

Hits for a request log grow with searches x courses, so they are never shuffled or materialized.
Matching uses scatter-gather instead: the index is sharded by course, each search is routed to the
shards containing one of its wanted terms, and Spark aggregates or ranks the per-shard results.
Shards are bucketed on write to avoid reshuffling them on each pass.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courseloom.catalog import flatten
from courseloom.functions.text import WHITESPACE
from courseloom.operators.joins import attach, skew_join
from courseloom.search import shards
from courseloom.search.index import ENTRY_KEY, Analyzer, build_index_entries
from courseloom.serving.filters import course_labels, filter_labels
from courseloom.sources.scratch import (
    MAX_BUCKETS,
    materialize,
    materialize_bucketed,
    materialize_with_count,
)

# Standard BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75

# Approximate catalog bytes and number of searches per task. Neither affects results.
SHARD_BYTES = 24 << 20
BATCH_SEARCHES = 1_000_000

_ROW_OVERHEAD_BYTES = 100
_TILE_KEY = ["shard", "batch"]
_MASK_BITS = 64

_PHRASE_PATTERN = '"([^"]*)"'
_EXCLUDED_WORD_PATTERN = f"(?<![^{WHITESPACE}])-[^{WHITESPACE}]*"


@dataclass(frozen=True)
class SearchableCatalog:
    """A catalog, its index entries, and the analyzer used to build them."""

    courses: DataFrame
    entries: DataFrame
    analyzer: Analyzer

    @classmethod
    def build(cls, courses: DataFrame, analyzer: Analyzer) -> "SearchableCatalog":
        """Index a catalog that has no stored index."""
        entries = build_index_entries(courses, analyzer).select(*ENTRY_KEY, "tf")
        return cls(courses, materialize(entries, "index"), analyzer)


def find_matches(
    searches: DataFrame, catalog: SearchableCatalog, scored: bool
) -> DataFrame:
    """Return one row per search_id and matching course_id. `relevance` is 0 unless `scored`.

    `searches` has one row per search_id, with its q and filters.
    """
    return Matches.find(searches, catalog, scored).rows()


@dataclass(frozen=True)
class Matches:
    """Search matches, computed on demand from materialized searches, course shards and routes."""

    searches: DataFrame
    courses: DataFrame
    routes: DataFrame
    batch_count: int
    shard_count: int
    tasks: int
    facets: tuple[str, ...]

    @classmethod
    def find(
        cls,
        searches: DataFrame,
        catalog: SearchableCatalog,
        scored: bool = False,
        facets: Mapping[str, Column] | None = None,
        ties: DataFrame | None = None,
    ) -> "Matches":
        """Match `searches` (one row per search_id, with q and filters) against the catalog.

        `facets` are non-null string expressions over flattened courses, used for facet counts.
        Relevance ties are broken by each course's `tie` in `ties`, if given, then by course_id.
        """
        parsed, search_count = materialize_with_count(
            _parse_searches(searches, catalog.analyzer), "search-terms"
        )
        facets = facets or {}
        batch_count = search_count // BATCH_SEARCHES + 1
        shard_count = _shard_count(catalog.courses)
        courses = _shard_courses(
            catalog,
            _collect_matched_terms(parsed, catalog, scored),
            facets,
            ties,
            shard_count,
        )
        # Over-allocate buckets so that two tiles are unlikely to hash to the same task.
        task_count = min(3 * shard_count * batch_count, MAX_BUCKETS)
        courses = courses.withColumn("batch", _explode_range(batch_count))
        courses = materialize_bucketed(courses, "search-shards", task_count, *_TILE_KEY)
        max_shard_id = courses.agg(F.max("shard")).first()[0] or 0
        routes = materialize(
            _route_searches_to_shards(parsed, courses), "search-routes"
        )
        return cls(
            parsed,
            courses,
            routes,
            batch_count,
            max_shard_id + 1,
            task_count,
            tuple(facets),
        )

    def rows(self) -> DataFrame:
        """Return the search_id, course_id and `relevance` of every match."""
        return self._ask(self._routed(), shards.every_match, self._match_columns())

    def totals(self) -> DataFrame:
        """Return the `total` match count per search_id, omitting searches with no matches."""
        shard_counts = self._ask(self._routed(), shards.counts, "n long")
        return shard_counts.groupBy("search_id").agg(F.sum("n").alias("total"))

    def facet_counts(self) -> DataFrame:
        """Return the match count `n` per search_id, `facet` and `value`, omitting zero counts."""
        count_fn = partial(shards.value_counts, self.facets)
        shard_counts = self._ask(
            self._routed(), count_fn, "facet string, value string, n long"
        )
        return shard_counts.groupBy("search_id", "facet", "value").agg(
            F.sum("n").alias("n")
        )

    def leading(self, depths: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return a superset of each search's top `depth` matches, and its depth and total.

        In the first pass, each shard reports a lower bound on the relevance of its top hits. The
        bounds are combined into a cutoff that retains enough matches, and the second pass queries
        only shards with hits that meet it. Relevance scores are rounded. The matches must have
        been built without facets.
        """
        shard_quota = F.expr(f"2 * depth DIV {self.shard_count} + 1")
        shard_queries = self._routed(depths).withColumn("share", shard_quota)
        summary_ddl = (
            "shard int, depth long, n long, best double, share long, floor double"
        )
        search_window = Window.partitionBy("search_id")
        # Break relevance ties in favour of the lower shard id.
        best_key, floor_key = (
            F.expr(f"struct({name} AS relevance, -shard AS lead)")
            for name in ("best", "floor")
        )
        cutoff = F.max(F.when(F.col("reached") >= F.col("depth"), floor_key)).over(
            search_window
        )
        shard_cutoffs = materialize(
            self._ask(shard_queries, shards.summaries, summary_ddl)
            .withColumn(
                "reached", F.sum("share").over(search_window.orderBy(floor_key.desc()))
            )
            .withColumns({"total": F.sum("n").over(search_window), "cutoff": cutoff})
            .where(F.isnull("cutoff") | (best_key >= F.col("cutoff")))
            .withColumn("cutoff", F.coalesce("cutoff.relevance", F.lit(float("-inf"))))
            .select("search_id", "shard", "depth", "total", "cutoff"),
            "cutoffs",
        )
        shard_queries = attach(
            shard_cutoffs.where("depth > 0").drop("total"), self.searches, "search_id"
        )
        matches = self._ask(shard_queries, shards.best_matches, self._match_columns())
        return matches, shard_cutoffs.select("search_id", "depth", "total").distinct()

    def _match_columns(self) -> str:
        return f"course_id {dict(self.courses.dtypes)['course_id']}, relevance double"

    def _routed(self, search_params: DataFrame | None = None) -> DataFrame:
        """Return one row per search and candidate `shard`."""
        searches = (
            self.searches
            if search_params is None
            else attach(search_params, self.searches, "search_id")
        )
        return (
            attach(self.routes, searches, "search_id")
            .withColumn("bit", _explode_range(min(self.shard_count, _MASK_BITS)))
            .where("bit_get(mask, bit) = 1")
            .select(*searches.columns, F.expr("first_shard + bit AS shard"))
        )

    def _ask(
        self,
        searches: DataFrame,
        collector: Callable[[pa.Table, shards.Hits], Iterator[tuple]],
        output_ddl: str,
    ) -> DataFrame:
        """Run each search on its `shard`; `collector` maps hits to search_id plus `output_ddl`."""
        schema = StructType.fromDDL(
            f"search_id {dict(searches.dtypes)['search_id']}, {output_ddl}"
        )
        arrow_schema = to_arrow_schema(schema)

        def search_shard(courses: pa.Table, search_batch: pa.Table) -> pa.Table:
            rows = collector(courses, shards.find_hits(courses, search_batch))
            return pa.Table.from_batches(
                shards.to_record_batches(rows, arrow_schema), arrow_schema
            )

        batch_id = F.pmod(F.xxhash64("search_id"), F.lit(self.batch_count)).cast("int")
        grouped_searches = (
            searches.withColumn("batch", batch_id)
            .repartition(self.tasks, *_TILE_KEY)
            .groupBy(*_TILE_KEY)
        )
        return (
            self.courses.groupBy(*_TILE_KEY)
            .cogroup(grouped_searches)
            .applyInArrow(search_shard, schema)
        )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _route_searches_to_shards(
    parsed_searches: DataFrame, courses: DataFrame
) -> DataFrame:
    """Map each search_id to shards with a wanted term, as bitmasks offset by `first_shard`."""
    bit = f"shard % {_MASK_BITS}"
    merged_mask = F.bit_or("mask").alias("mask")
    mask_exprs = f"shard - {bit} AS first_shard", f"shiftleft(1L, {bit}) AS mask"
    shard_terms = courses.where("batch = 0").selectExpr(
        "explode(terms) AS term", *mask_exprs
    )
    term_masks = materialize(
        shard_terms.groupBy("term", "first_shard").agg(merged_mask), "term-shards"
    )
    wanted_terms = parsed_searches.selectExpr("search_id", "explode(wanted) AS term")
    return (
        skew_join(wanted_terms, term_masks, "term")
        .groupBy("search_id", "first_shard")
        .agg(merged_mask)
    )


def _parse_searches(searches: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Parse searches into terms, phrases and labels, dropping those with no `wanted` term."""
    return (
        search_terms(searches, analyzer)
        .groupBy("search_id", "filters", "phrases")
        .agg(
            F.expr("sort_array(collect_list(IF(excluded, NULL, term))) AS wanted"),
            F.expr("collect_list(IF(excluded, term, NULL)) AS excluded"),
        )
        .where("size(wanted) > 0")
        .withColumns(
            {
                "phrases": F.col("phrases").cast("array<binary>"),
                "labels": filter_labels(),
            }
        )
        .drop("filters")
    )


def _collect_matched_terms(
    parsed_searches: DataFrame, catalog: SearchableCatalog, scored: bool
) -> DataFrame:
    """Collect each course's `terms` that appear in any search, with their `scores`."""
    query_terms = parsed_searches.select(
        F.explode(F.concat("wanted", "excluded")).alias("term")
    ).distinct()
    entries = catalog.entries.select(*ENTRY_KEY, "tf")
    query_terms = materialize(query_terms, "asked")
    if scored:
        entries = _with_bm25(entries, query_terms, catalog.courses)
    else:
        entries = skew_join(entries, query_terms, "term").withColumn(
            "score", F.lit(0.0)
        )
    course_terms = entries.groupBy("course_id").agg(
        F.collect_list(F.struct("term", "score")).alias("held")
    )
    return course_terms.selectExpr(
        "course_id", "held.term AS terms", "held.score AS scores"
    )


def _searchable_fields() -> Column:
    return F.concat(
        F.array("title", "short_description"), F.coalesce("keywords", F.array())
    )


def _shard_count(courses: DataFrame) -> int:
    total_bytes = F.sum(
        F.octet_length(F.concat_ws(" ", _searchable_fields())) + _ROW_OVERHEAD_BYTES
    )
    min_shards = (courses.agg(total_bytes).first()[0] or 0) // SHARD_BYTES + 1
    return max(min_shards, courses.sparkSession.sparkContext.defaultParallelism)


def _shard_courses(
    catalog: SearchableCatalog,
    held: DataFrame,
    facets: Mapping[str, Column],
    ties: DataFrame | None,
    shard_count: int,
) -> DataFrame:
    """Assign a `shard` and a tie-break ordinal `place` to each course with terms in `held`.

    Courses with the same facet values are co-located to keep per-shard facet cardinality low.
    Without facets, shard order follows the tie-break order.
    """
    # Phrases cannot contain double quotes, so this separator prevents matches across fields.
    text = F.concat_ws('"', F.transform(_searchable_fields(), F.lower)).cast("binary")
    derived_columns = {"text": text, "labels": course_labels(), **facets}
    columns = (column.alias(name) for name, column in derived_columns.items())
    courses = flatten(catalog.courses).select("course_id", *columns)
    sort_order = ["course_id"]
    if facets or ties is not None:
        courses = attach(held, courses, "course_id")
        if ties is not None:
            courses = courses.join(ties, "course_id")
            sort_order = ["tie", "course_id"]
        courses = courses.repartitionByRange(shard_count, *facets, *sort_order)
    else:
        courses = _range_partitioned_join(held, courses, shard_count)
    return (
        courses.sortWithinPartitions(*sort_order)
        .withColumns(
            {"shard": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
        .drop("tie")
    )


def _range_partitioned_join(
    held: DataFrame, courses: DataFrame, partition_count: int
) -> DataFrame:
    """Join matched terms to courses and range-partition by course_id in a single shuffle."""
    course_window = Window.partitionBy("course_id")
    value_columns = held.drop("course_id").columns
    return (
        held.unionByName(
            courses.withColumn("is_course", F.lit(True)), allowMissingColumns=True
        )
        .where("course_id IS NOT NULL")
        .repartitionByRange(partition_count, "course_id")
        .withColumns(
            {
                name: F.first(name, ignorenulls=True).over(course_window)
                for name in value_columns
            }
        )
        .where("is_course AND terms IS NOT NULL")
        .drop("is_course")
    )


def search_terms(searches: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each search's distinct terms, flagged as `wanted`, `excluded` or both.

    Exclusion takes precedence during matching when both flags are set.
    """
    phrases = F.regexp_extract_all(F.lower("q"), F.lit(_PHRASE_PATTERN), 1)
    unquoted_text = F.regexp_replace("q", _PHRASE_PATTERN, " ")
    wanted_text = F.concat_ws(
        " ", F.regexp_replace(unquoted_text, _EXCLUDED_WORD_PATTERN, " "), phrases
    )
    excluded_text = F.concat_ws(
        " ", F.regexp_extract_all(unquoted_text, F.lit(_EXCLUDED_WORD_PATTERN), 0)
    )
    texts = searches.select(
        "search_id",
        "filters",
        F.array_remove(phrases, "").alias("phrases"),
        F.stack(F.lit(2), F.lit(False), wanted_text, F.lit(True), excluded_text).alias(
            "excluded", "text"
        ),
    )
    return (
        analyzer.terms(texts, "text")
        .groupBy("search_id", "filters", "phrases", "term")
        .agg(
            F.bool_or("excluded").alias("excluded"),
            F.expr("bool_or(NOT excluded) AS wanted"),
        )
    )


def _with_bm25(
    index: DataFrame, query_terms: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the entries for `query_terms` with a BM25 `score` based on catalog-wide statistics.

    An index with stored changes is merged on read, so it is scanned only once. Non-query terms
    contribute only to document length and are aggregated under a null term.
    """
    term_counts = materialize(
        skew_join(index, query_terms.withColumn("asked", F.lit(True)), "term", "left")
        .groupBy("course_id", F.when(F.col("asked"), F.col("term")).alias("term"))
        .agg(F.sum("tf").alias("tf")),
        "asked-entries",
    )
    entries = term_counts.where("term IS NOT NULL")
    doc_lengths = term_counts.groupBy("course_id").agg(F.sum("tf").alias("length"))
    doc_frequencies = entries.groupBy("term").agg(F.count("*").alias("df"))
    doc_count = catalog.select(F.count("*")).scalar()
    avg_doc_length = term_counts.select(F.sum("tf")).scalar() / doc_count
    tf, doc_freq = F.col("tf"), F.col("df")
    idf = F.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / avg_doc_length)
    return (
        skew_join(entries, materialize(doc_frequencies, "frequencies"), "term")
        .join(doc_lengths, "course_id")
        .withColumn("score", idf * (BM25_K1 + 1) * tf / (tf + length_norm))
    )
