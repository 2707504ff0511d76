"""Jobs that publish the catalog and model outputs for downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.learning.classifier import Predictions
from courseloom.learning.topics import TopicModel
from courseloom.serving.view import to_short_listing
from courseloom.sources.files import read_catalog_json, write_catalog_json
from courseloom.sources.store import Store
from courseloom.sources.tables import create_single_row_df, require_column

RUNS_TABLE = "runs"
JSON_EXPORT = "courses_json"
MODEL_ERRORS_TABLE = "model_errors"


def publish_table(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Overwrite `table` with `df` and return the written rows."""
    with store.commit(table) as txn:
        return txn.replace(table, df)


def list_catalog(store: Store, courses: DataFrame, run_time: datetime) -> DataFrame:
    """Return the short listing with the total course count. Log the run after reading the catalog."""
    total = F.lit(courses.count()).cast("long")
    with store.commit("listing") as txn:
        txn.append(
            RUNS_TABLE,
            create_single_row_df(
                store.spark, status="ok", run_at=run_time, total=total
            ),
        )
    return to_short_listing(courses).withColumn("total", total)


def export_json(store: Store, courses: DataFrame) -> DataFrame:
    """Export the catalog as JSON Lines, replacing the previous export, and read it back."""
    require_column(courses, "course_id")
    with store.commit("export") as txn:
        write_catalog_json(courses, txn.path(JSON_EXPORT))
    return read_json_export(store)


def read_json_export(store: Store) -> DataFrame:
    """Read the courses from the store's latest JSON export."""
    export_dir = store.folders(JSON_EXPORT).whole
    if export_dir is None:
        raise FileNotFoundError(f"There is no JSON export in {store.location}.")
    return read_catalog_json(store.spark, export_dir)


def publish_predictions(
    store: Store, model_name: str, predictions: Predictions
) -> DataFrame:
    """Write predictions to the `model_name` table and log the held-out and baseline errors."""
    with store.commit(model_name) as txn:
        txn.append(
            MODEL_ERRORS_TABLE,
            predictions.evaluation().withColumn("model", F.lit(model_name)),
        )
        return txn.replace(model_name, predictions.courses)


def publish_topics(store: Store, model: TopicModel) -> TopicModel:
    """Write the topics and per-course topic mixtures in a single commit."""
    with store.commit("topics") as txn:
        return TopicModel(
            txn.replace("topics", model.topics),
            txn.replace("topic_mixtures", model.mixtures),
        )
