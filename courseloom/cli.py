"""Import, search, summarise and recommend a course catalog on Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.analytics.facets import get_facet_values
from courseloom.analytics.stats import catalog_counts, ranked_stats
from courseloom.ingest.feeds import FEEDS, union_feeds
from courseloom.ingest.header import CsvFiles
from courseloom.operators.joins import filter_by_batch_keys
from courseloom.plans import imports, indexing, nightly, publishing, recommendations
from courseloom.plans.answering import build_response
from courseloom.plans.removal import remove_source
from courseloom.plans.screening import validate_files
from courseloom.queries import all_queries
from courseloom.queries.inputs import Inputs
from courseloom.recommend.corpus import MIN_TEXT_LENGTH
from courseloom.recommend.neighbours import MIN_COSINE, NUM_NEIGHBOURS
from courseloom.recommend.projection import (
    CONSERVATIVE_SEARCH_CONFIG,
    CappedSearchConfig,
)
from courseloom.schema import TABLE_SCHEMAS
from courseloom.search.index import Analyzer
from courseloom.serving.filters import FILTER_NAMES
from courseloom.serving.lookups import (
    DEFAULT_SERVED_ENTRIES,
    get_course_details,
    get_served_neighbours,
)
from courseloom.serving.paging import DEFAULT_PAGE_SIZE
from courseloom.session import STREAMING_CONF, build_session
from courseloom.sources.scratch import materialize, scratch_scope
from courseloom.sources.store import Store
from courseloom.sources.tables import create_single_row_df, read_documents
from courseloom.sources.word_lists import read_stop_words, read_word_stems

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

_EXACT_HELP = "miss no neighbour, at a cost that grows faster than the catalog"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    run(
        build_session(settings=STREAMING_CONF if args.command is _stream else None),
        args,
    )


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command in `spark`, and show or write its result."""
    with scratch_scope(spark):
        result = args.command(spark, args)
        if args.output:
            result.write.save(args.output, format=args.output_format)
        elif args.command in (_browse, _search):
            response = materialize(result, "response")
            response.drop("courses").show()
            response.selectExpr("inline(courses)").show(args.show, truncate=60)
        else:
            result.show(args.show, truncate=60)


def _store(spark: SparkSession, args: Arguments) -> Store:
    seeds = (
        {imports.COURSES: read_documents(spark, args.catalog)} if args.catalog else None
    )
    return Store(spark, args.store, seeds)


def _load_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    return imports.stored_catalog(_store(spark, args))


def _build_analyzer(spark: SparkSession, args: Arguments) -> Analyzer:
    return Analyzer(
        read_stop_words(spark, args.stop_words), read_word_stems(spark, args.stems)
    )


def _build_settings(settings_cls: type, args: Arguments):
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _load_document_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[Store, DataFrame, DataFrame]:
    store = _store(spark, args)
    options = dict(args.input_option)
    documents = (
        read_documents(spark, args.input, args.input_format, args.id_column, options)
        if args.input or options
        else imports.stored_catalog(store)
    )
    return store, documents, read_stop_words(spark, args.stop_words)


def _import(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import a source's files into the catalog."""
    return imports.import_source(
        _store(spark, args), args.source, args.path, args.run_time
    ).report


def _screen(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate market CSV files before an import and quarantine invalid records."""
    return validate_files(_store(spark, args), CsvFiles.in_folder(spark, args.path))


def _remove_source(spark: SparkSession, args: Arguments) -> DataFrame:
    """Delete a source's courses from the catalog, the search index and the neighbour lists."""
    return remove_source(_store(spark, args), args.source_name).selectExpr(
        "count(*) AS deleted"
    )


def _sync(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process the sync requests in a data folder that have not been logged yet."""
    inputs = Inputs(spark, args.data_dir)
    requests = inputs.table("sync_requests")
    return imports.run_syncs(
        _store(spark, args), requests, inputs.feed_rows(), args.run_time
    )


def _submit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Insert valid new courses from a table of JSON submissions."""
    submissions = spark.read.schema(TABLE_SCHEMAS["course_submissions"]).parquet(
        args.path
    )
    decisions = imports.add_submissions(_store(spark, args), submissions, args.run_time)
    return decisions.groupBy("status", "problem").count()


def _nightly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import both sources, then recompute the recommendations and statistics."""
    feed_rows = union_feeds(
        *(imports.read_source(spark, name, getattr(args, name)) for name in FEEDS)
    )
    stop_words = read_stop_words(spark, args.stop_words)
    result = nightly.run_cycle(
        _store(spark, args), feed_rows, stop_words, args.run_time, args.exact
    )
    return result.groupBy("action", "featurised").count()


def _recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the neighbour table with each course's most similar courses."""
    text_settings = _build_settings(recommendations.TextSettings, args)
    search_args = args.k, args.min_cosine, text_settings, args.exact
    return recommendations.recommend(*_load_document_inputs(spark, args), *search_args)


def _recall(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure recall against an exact search without changing the served recommendations."""
    text_settings = _build_settings(recommendations.TextSettings, args)
    return recommendations.measure_recall(
        *_load_document_inputs(spark, args), args.k, args.min_cosine, text_settings
    )


def _recommend_capped(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write neighbour lists using size-capped buckets, for comparison rather than serving."""
    search_config = _build_settings(CappedSearchConfig, args)
    text_settings = _build_settings(recommendations.TextSettings, args)
    return recommendations.recommend_capped(
        *_load_document_inputs(spark, args), search_config, text_settings
    )


def _index(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the search index. Later catalog changes update it automatically."""
    store = _store(spark, args)
    return indexing.build_index(
        store, imports.stored_catalog(store), _build_analyzer(spark, args)
    )


def _browse(spark: SparkSession, args: Arguments, text: str = "") -> DataFrame:
    """Show one page of the filtered catalog, newest first, with pagination metadata."""
    filters = {name: getattr(args, name) for name in FILTER_NAMES}
    return build_response(
        _store(spark, args), text, args.page, args.page_size, **filters
    )


def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one page of search results from the stored index, with pagination metadata."""
    return _browse(spark, args, args.text)


def _course(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a course by id, or the reason the lookup failed."""
    request = create_single_row_df(
        spark, request_id=0, route="detail", course_id=args.id
    )
    courses = _load_catalog(spark, args).filter(F.col("course_id") == args.id.lower())
    return get_course_details(request, courses).drop("request_id")


def _similar(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the stored recommendations for a course."""
    store = _store(spark, args)
    request = create_single_row_df(
        spark, request_id=0, route="similar", course_id=args.id, list_limit=args.limit
    )
    neighbour_lists = recommendations.stored_lists(store).filter(
        F.col("course_id") == args.id
    )
    neighbour_ids = neighbour_lists.select(F.explode("similar_ids").alias("course_id"))
    courses = filter_by_batch_keys(
        imports.stored_catalog(store), neighbour_ids, imports.ID
    )
    return (
        get_served_neighbours(request, neighbour_lists, courses)
        .drop("request_id")
        .orderBy("position")
    )


def _facets(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the available values for each filter."""
    return get_facet_values(_load_catalog(spark, args)).orderBy("position", "facet")


def _stats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count courses by source, language, level and keyword."""
    counts = catalog_counts(_load_catalog(spark, args))
    return ranked_stats(counts).orderBy("position", "dimension")


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the catalog as JSON Lines and show the output folder."""
    store = _store(spark, args)
    publishing.export_json(store, imports.stored_catalog(store))
    return create_single_row_df(
        spark, folder=store.folders(publishing.JSON_EXPORT).whole
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a data folder."""
    query = all_queries()[args.name]
    if not args.store:
        return query(spark, args.data_dir)
    if "location" not in inspect.signature(query).parameters:
        raise ValueError(f"The query {args.name} takes no store.")
    return query(spark, args.data_dir, location=args.store)


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming query over a data folder, resuming from its checkpoint in the store."""
    return all_queries()[args.name](spark, args.data_dir, args.store, args.every)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    output_opts, store_opts, word_list_opts, text_opts, page_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output_opts.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    output_opts.add_argument("--output-format", default="parquet")
    output_opts.add_argument(
        "--show", type=int, default=DEFAULT_PAGE_SIZE, help="rows of the result to show"
    )
    store_opts.add_argument(
        "--store", required=True, help="location of the catalog and all results"
    )
    store_opts.add_argument(
        "--catalog", help="Parquet catalog to start from if the store has none"
    )
    store_opts.add_argument(
        "--run-time", type=_parse_timestamp, default=datetime.now(UTC), help="ISO time"
    )
    word_list_opts.add_argument(
        "--stop-words", help="Parquet table of words; default: Spark's English list"
    )
    word_list_opts.add_argument(
        "--stems", help="Parquet table of word and stem, for the search index"
    )
    text_opts.add_argument(
        "--input", help="documents to compare; default: the store's catalog"
    )
    text_opts.add_argument("--input-format", default="parquet")
    text_opts.add_argument(
        "--input-option",
        type=_parse_key_value,
        action="append",
        default=[],
        help="reader's NAME=VALUE",
    )
    text_opts.add_argument("--id-column", default="course_id")
    text_opts.add_argument("--min-text-length", type=int, default=MIN_TEXT_LENGTH)
    text_opts.add_argument(
        "--sample-size", type=int, help="run on a random sample of this size"
    )
    text_opts.add_argument(
        "--hash-slots", type=int, help="hash the terms into this many slots"
    )
    for name in FILTER_NAMES:
        page_opts.add_argument(f"--{name.replace('_', '-')}", default="")
    page_opts.add_argument("--page", type=int, default=1)
    page_opts.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)

    parser = argparse.ArgumentParser(prog="courseloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=[*parents, output_opts], help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_argument = add_command("import", _import, store_opts)
    add_argument("source", help=f"{' or '.join(FEEDS)}, in any case")
    add_argument("path", help="a file or a folder of files")
    add_command("screen", _screen, store_opts)(
        "path", help="a file or a folder of files"
    )
    add_command("remove-source", _remove_source, store_opts)(
        "source_name", help="exactly as courses name it"
    )
    add_command("sync", _sync, store_opts)("data_dir")
    add_command("submit", _submit, store_opts)("path")
    add_argument = add_command("nightly", _nightly, store_opts, word_list_opts)
    for name in FEEDS:
        add_argument(
            f"--{name}", required=True, help=f"the {name} source's file or folder"
        )
    add_argument("--exact", action="store_true", help=_EXACT_HELP)
    for name, command in (("recall", _recall), ("recommend", _recommend)):
        add_argument = add_command(name, command, store_opts, word_list_opts, text_opts)
        add_argument("--k", type=int, default=NUM_NEIGHBOURS)
        add_argument("--min-cosine", type=float, default=MIN_COSINE)
    add_argument("--exact", action="store_true", help=_EXACT_HELP)
    add_argument = add_command(
        "recommend-capped", _recommend_capped, store_opts, word_list_opts, text_opts
    )
    for name, default in asdict(CONSERVATIVE_SEARCH_CONFIG).items():
        add_argument(f"--{name.replace('_', '-')}", type=type(default), default=default)
    add_command("index", _index, store_opts, word_list_opts)
    add_command("browse", _browse, store_opts, page_opts)
    add_command("search", _search, store_opts, page_opts)(
        "text", help='words, "phrases" and -exclusions'
    )
    add_command("course", _course, store_opts)("id")
    add_argument = add_command("similar", _similar, store_opts)
    add_argument("id")
    add_argument("--limit", default=str(DEFAULT_SERVED_ENTRIES))
    add_command("facets", _facets, store_opts)
    add_command("stats", _stats, store_opts)
    add_command("export", _export, store_opts)
    add_argument = add_command("query", _query)
    add_argument("name", choices=sorted(all_queries()))
    add_argument("data_dir")
    add_argument(
        "--store", help="where to keep the query's tables, if it takes a location"
    )
    add_argument = add_command("stream", _stream)
    add_argument(
        "name", choices=[name for name in all_queries() if name.startswith("stream_")]
    )
    add_argument("data_dir")
    add_argument(
        "--store", required=True, help="location of this stream's tables and checkpoint"
    )
    add_argument("--every", help="keep running at this interval, such as '5 minutes'")
    return parser
