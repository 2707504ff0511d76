"""Parsing and mapping for the market feed, which is delivered as CSV files with a header row."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.functions.csv import first_record, parse_record_fields, split_records
from courseloom.functions.dates import parse_date
from courseloom.functions.labels import canonical_link, level_class
from courseloom.functions.text import clean, first_non_empty, trim
from courseloom.ingest.feeds import MARKET, NO_LINK
from courseloom.operators.columns import with_column_no_pushdown
from courseloom.operators.joins import skew_join
from courseloom.operators.sizing import (
    repartition_if_few_splits,
    repartition_for_compute,
)
from courseloom.schema import NO_DESCRIPTION, UNKNOWN, UNTITLED
from courseloom.sources.files import list_files, read_csv_records
from courseloom.sources.scratch import materialize

# Maps each CSV header name that is read to its output column name.
COLUMNS_BY_HEADER = {
    "id": "id",
    "title": "title",
    "headline": "headline",
    "desc": "description",
    "course_url": "course_url",
    "category": "category",
    "subcategory": "subcategory",
    "topic": "topic",
    "language": "language",
    "level": "level",
    "last_update_date": "last_update_date",
    "published_time": "published_time",
}
DATE_COLUMNS = ("last_update_date", "published_time")
KEYWORD_COLUMNS = ("category", "subcategory", "topic")


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files, with one delivery per file.

    `headers` holds each file's column `names`, empty if the header is missing or malformed.
    `records` holds the data records with the feed's named columns, the raw text as `record`, and
    `surplus_fields`: the record's field count minus the header's. For a malformed record,
    `surplus_fields` and all named columns are null.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def in_contents(cls, files: DataFrame) -> "CsvFiles":
        """Parse a DataFrame of whole files with the columns file_id, received_at and content.

        Records also include file_id and record_no, the 1-based data record number within the file.
        """
        header = first_record("content")
        files = files.withColumns({"delivery_id": F.col("file_id"), "header": header})
        numbered_records = F.posexplode(split_records("content")).alias(
            "record_no", "record"
        )
        records = (
            files.select("*", numbered_records).drop("content").filter("record_no > 0")
        )
        records = records.withColumn("record_id", F.struct("file_id", "record_no"))
        return cls._read(
            files, repartition_for_compute(records, "file_id", "record_no")
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Read a CSV file or a directory of CSV files. Fails if the path does not exist."""
        records = read_csv_records(spark, path)
        headers = records.groupBy("file").agg(
            F.min("place").alias("header_place"),
            F.min_by("record", "place").alias("header"),
        )
        headers = materialize(headers, "headers")
        delivery_cols = {"delivery_id": F.col("file")}
        records = skew_join(records, headers, "file").filter("place > header_place")
        return cls._read(
            list_files(spark, path)
            .join(headers, "file", "left")
            .withColumns(delivery_cols),
            records.withColumns(
                {**delivery_cols, "record_id": F.struct("file", "place")}
            ),
        )

    @classmethod
    def _read(cls, files: DataFrame, records: DataFrame) -> "CsvFiles":
        """Parse each `record` into columns using its `header`; empty or missing fields are null."""
        header_names = F.coalesce(
            parse_record_fields(F.col("header")), F.array()
        ).alias("names")
        field_exprs = [
            f"nullif(get(fields, int(array_position(names, '{header}')) - 1), '') AS {name}"
            for header, name in COLUMNS_BY_HEADER.items()
        ]
        records = (
            records.select(
                "*", header_names, parse_record_fields(F.col("record")).alias("fields")
            )
            .selectExpr(
                "*", *field_exprs, "array_size(fields) - size(names) AS surplus_fields"
            )
            .drop("header", "names", "fields")
        )
        return cls(files.select("delivery_id", header_names), records)


def map_records(records: DataFrame) -> DataFrame:
    """Map each record to the common feed schema. Records without a link are marked as rejected."""
    keywords = F.array(*(trim(clean(name)) for name in KEYWORD_COLUMNS))
    description = first_non_empty(
        clean("description"), clean("headline"), default=NO_DESCRIPTION
    )
    return _with_link(repartition_if_few_splits(records, "record_id")).select(
        *MARKET.columns(),
        F.col("record_id").alias("row_id"),
        "delivery_id",
        "received_at",
        F.when(F.isnull("access_link"), NO_LINK).alias("reason"),
        F.col("course_url").alias("raw"),
        "access_link",
        trim(first_non_empty(clean("title"), default=UNTITLED)).alias("title"),
        trim(description).alias("short_description"),
        F.array_except(keywords, F.lit(["", "-"])).alias("keywords"),
        trim(first_non_empty(clean("language"), default=UNKNOWN)).alias("language"),
        F.coalesce(level_class(clean("level")), F.lit(UNKNOWN)).alias("level"),
        clean("id").alias("external_id"),
        F.coalesce(*_parse_date_columns().values()).alias("last_updated"),
    )


def get_record_links(records: DataFrame) -> DataFrame:
    """Return each record's canonical link and `link_records`, the number of records sharing it."""
    links = _with_link(records).select("record_id", "access_link")
    counts = links.groupBy("access_link").agg(F.count("*").alias("link_records"))
    return skew_join(links, counts, "access_link", "left").select(
        *links.columns, "link_records"
    )


def get_record_dates(records: DataFrame) -> DataFrame:
    """Return each record's last_updated and `taken_from`, the first column with a valid date."""
    source_column = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in DATE_COLUMNS)
    )
    return records.withColumns(_parse_date_columns()).select(
        "record_id",
        F.coalesce(*DATE_COLUMNS).alias("last_updated"),
        source_column.alias("taken_from"),
    )


def _with_link(records: DataFrame) -> DataFrame:
    return with_column_no_pushdown(
        records, "access_link", canonical_link("course_url", MARKET.source_url)
    )


def _parse_date_columns() -> dict[str, Column]:
    return {name: parse_date(trim(clean(name))) for name in DATE_COLUMNS}
