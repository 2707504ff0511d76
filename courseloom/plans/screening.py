"""Job that validates incoming CSV files."""

from pyspark.sql import DataFrame

from courseloom.ingest.header import COLUMNS_BY_HEADER, CsvFiles
from courseloom.ingest.screening import build_file_report, with_rejection_reason
from courseloom.sources.scratch import materialize
from courseloom.sources.store import Store

IMPORTABLE_RECORDS_TABLE = "importable_records"
QUARANTINED_RECORDS_TABLE = "quarantined_records"
SCREENING_REPORT_TABLE = "screening_report"


def validate_files(store: Store, files: CsvFiles) -> DataFrame:
    """Write importable records, quarantined records and a per-file report, and return the report.

    Importable records use the header feed schema. Quarantined records include the source file,
    rejection reason and raw text.
    """
    validated = materialize(with_rejection_reason(files.records), "screened")
    metadata_cols = ["record_id", "delivery_id", "received_at"]
    with store.commit("screening") as txn:
        importable = validated.filter("reason IS NULL").select(
            *metadata_cols, *COLUMNS_BY_HEADER.values()
        )
        rejected = validated.filter("reason IS NOT NULL").select(
            *metadata_cols, "reason", "record"
        )
        txn.replace(IMPORTABLE_RECORDS_TABLE, importable)
        txn.replace(QUARANTINED_RECORDS_TABLE, rejected)
        return txn.replace(
            SCREENING_REPORT_TABLE, build_file_report(files.headers, validated)
        )
