"""Pre-import validation and record count reconciliation for the market feed's CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.labels import canonical_link
from courseloom.ingest.feeds import MARKET, NO_LINK
from courseloom.ingest.header import COLUMNS_BY_HEADER

BROKEN_QUOTING = "broken"


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each `CsvFiles` record; null if the record is importable."""
    is_missing_link = F.isnull(canonical_link("course_url", MARKET.source_url))
    reason = F.when(F.isnull("surplus_fields"), BROKEN_QUOTING).when(
        is_missing_link, NO_LINK
    )
    return records.withColumn("reason", reason)


def build_file_report(headers: DataFrame, validated: DataFrame) -> DataFrame:
    """Report each file's missing and unknown columns and its record counts by validation outcome.

    `records` is the sum of `broken`, `no_link` and `importable`.
    """
    reason = F.col("reason")
    surplus_fields = F.col("surplus_fields")
    count_conditions = {
        "records": F.lit(True),
        "broken": reason == BROKEN_QUOTING,
        "no_link": reason == NO_LINK,
        "importable": reason.isNull(),
        "short_records": surplus_fields < 0,
        "long_records": surplus_fields > 0,
    }
    counts = validated.groupBy("delivery_id").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    expected = F.lit(list(COLUMNS_BY_HEADER))
    return headers.join(counts, "delivery_id", "left").select(
        "delivery_id",
        F.sort_array(F.array_except(expected, "names")).alias("missing_columns"),
        F.sort_array(F.array_except(F.array_remove("names", ""), expected)).alias(
            "unknown_columns"
        ),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_conditions),
    )
