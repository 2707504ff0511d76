"""Readers and writers for feed files and JSON exports.

Lines and records are keyed by `file` and `place`, which increases monotonically within a file.
`received_at` is the file's modification time. Readers fail eagerly if the input is missing.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courseloom.functions.csv import BROKEN, CLOSED, OPEN, quote_state_after
from courseloom.functions.text import BOM
from courseloom.operators.joins import skew_join
from courseloom.schema import CATALOG_SCHEMA
from courseloom.sources.scratch import materialize

_QUOTE_STATES = {"outside": False, "inside": True}

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timeZone": "UTC",
    "lineSep": "\n",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from the UTF-8 files at `path`. A CR before the LF is preserved in `line`."""
    # The row counter restarts in every task, so it is combined with the split's byte offset.
    position_expr = "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS row)"
    return spark.read.text(str(path), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS received_at",
        f"{position_expr} AS place",
        "value AS line",
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List every `file` at `path`, including empty ones, using Spark's input file listing."""
    file_uris = spark.read.text(str(path)).inputFiles()
    files = spark.createDataFrame([(uri,) for uri in file_uris], "file string")
    # Match the paths reported by scans, which use a single slash for URIs without a host.
    return files.select(F.regexp_replace("file", "^([^:/]+):///", "$1:/").alias("file"))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read every CSV `record` at `path`, including headers, using the rules of `split_records`.

    Spark's multi-line CSV reader uses a single task per file. This reader processes large files in
    splits, and merges lines only if the quoted field spanning them is properly closed.
    """
    lines = _with_quote_state(read_lines(spark, path))
    is_multiline = F.col("inside") | F.col("opens")
    fragments = _with_record_start(
        materialize(lines.filter(is_multiline), "spanning-lines")
    )
    closed_records = fragments.filter(
        F.col("inside") & (F.col("from_inside") == CLOSED)
    )
    closed_records = closed_records.select(
        "file", "first_place", F.col("first_place").alias("record_place")
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "\n"
    )
    merged_records = (
        skew_join(fragments, closed_records, ["file", "first_place"], "left")
        .groupBy("file", "received_at", F.coalesce("record_place", "place"))
        .agg(record_text)
    )
    records = (
        lines.filter(~is_multiline)
        .select("file", "received_at", "place", F.col("line").alias("record"))
        .union(merged_records)
        .withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    )
    return materialize(records.filter("record != ''"), "records")


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag lines that start within quotes (`inside`) or begin a multi-line record (`opens`).

    A line that makes an open quoted field malformed is reparsed as the start of a record. Each line
    therefore sets, preserves or toggles the quote state, so the state follows from the last value
    set and the toggles since. It is computed within each split, then across per-split summaries.
    """
    split_window = Window.partitionBy("file", "split").orderBy("place")
    is_first_line = (F.col("split") == 0) & (F.row_number().over(split_window) == 1)
    line = F.col("line")
    from_inside = F.col("from_inside")
    if_outside = F.col("if_outside")
    line_states = (
        lines.withColumn("split", F.col("place.split"))
        .withColumn(
            "line",
            F.when(is_first_line, F.regexp_replace(line, f"^{BOM}", "")).otherwise(
                line
            ),
        )
        .withColumn("from_inside", quote_state_after(line, inside=True))
        .withColumn("if_outside", quote_state_after(line, inside=False) == OPEN)
        .withColumn(
            "if_inside", (from_inside == OPEN) | ((from_inside == BROKEN) & if_outside)
        )
    )
    line_states = materialize(
        _compose_quote_transitions(line_states, ["file", "split"], "place"), "lines"
    )

    split_transitions = line_states.groupBy("file", "split").agg(
        *(
            F.max_by(f"after_{state}", "place").alias(f"if_{state}")
            for state in _QUOTE_STATES
        )
    )
    split_start_states = _compose_quote_transitions(
        split_transitions, ["file"], "split"
    ).selectExpr("file", "split", "before_outside AS entered")
    return (
        line_states.join(split_start_states, ["file", "split"])
        .withColumn("inside", F.expr("IF(entered, before_inside, before_outside)"))
        .withColumn("opens", if_outside & (~F.col("inside") | (from_inside == BROKEN)))
        .select(*lines.columns, "split", "from_inside", "inside", "opens")
    )


def _compose_quote_transitions(
    transitions: DataFrame, keys: list[str], order: str
) -> DataFrame:
    """Compose quote state transitions in order within each group.

    `if_outside` and `if_inside` indicate whether a transition ends inside quotes, given its start
    state. Adds the state before and after each transition for both initial states of the group:
    before_outside, after_outside, before_inside and after_inside.
    """
    running_window = Window.partitionBy(*keys).orderBy(order)
    is_toggled = (
        F.count_if(F.expr("if_outside AND NOT if_inside")).over(running_window) % 2 == 1
    )
    base_state = F.expr("IF(if_outside = if_inside, if_outside != flipped, NULL)")
    transitions = transitions.withColumn("flipped", is_toggled)
    transitions = transitions.withColumn(
        "last_set", F.last(base_state, ignorenulls=True).over(running_window)
    )
    after_cols = {
        f"after_{state}": F.coalesce("last_set", F.lit(in_quotes)) != F.col("flipped")
        for state, in_quotes in _QUOTE_STATES.items()
    }
    before_cols = {
        f"before_{state}": F.lag(f"after_{state}", default=in_quotes).over(
            running_window
        )
        for state, in_quotes in _QUOTE_STATES.items()
    }
    return transitions.withColumns(after_cols).withColumns(before_cols)


def _with_record_start(lines: DataFrame) -> DataFrame:
    """Add `first_place` by forward-filling the `place` of record-opening lines within each file."""
    record_start = F.when(F.col("opens"), F.col("place"))
    prior_splits_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_starts = (
        lines.groupBy("file", "split")
        .agg(F.max(record_start).alias("last_opening"))
        .select(
            "file",
            "split",
            F.max("last_opening").over(prior_splits_window).alias("carried"),
        )
    )
    start_in_split = F.max(record_start).over(
        Window.partitionBy("file", "split").orderBy("place")
    )
    lines_with_start = lines.join(prior_starts, ["file", "split"])
    lines_with_start = lines_with_start.withColumn(
        "first_place", F.coalesce(start_in_split, "carried")
    )
    return materialize(lines_with_start, "runs")


def write_catalog_json(courses: DataFrame, path: str) -> None:
    """Write courses to a new directory as JSON Lines, one document per course."""
    courses.write.options(**_JSON_OPTIONS).json(str(path))


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read courses from JSON Lines. Missing fields are null; a missing id raises an error."""
    documents = spark.read.options(mode="FAILFAST", **_JSON_OPTIONS).json(
        str(path), CATALOG_SCHEMA
    )
    missing_id_error = F.raise_error(F.lit(f"A document in {path} has no course_id."))
    return documents.withColumn("course_id", F.coalesce("course_id", missing_id_error))
