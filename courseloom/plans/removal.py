"""Job that deletes all courses from a source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.plans import indexing
from courseloom.plans.imports import COURSES, current_catalog
from courseloom.plans.recommendations import NEIGHBOUR_TABLE
from courseloom.recommend.stored import remove_courses_from_lists
from courseloom.sources.scratch import materialize_with_count
from courseloom.sources.store import Store


def remove_source(store: Store, source_name: str) -> DataFrame:
    """Delete the courses whose source exactly matches `source_name` and return their ids.

    The catalog, search index and neighbour lists are updated in one commit, so an interrupted run
    is safe to retry. If the source has no courses, nothing is written.
    """
    courses = current_catalog(store)
    matches_source = F.col("source.name").eqNullSafe(source_name)
    deleted_ids, num_deleted = materialize_with_count(
        courses.filter(matches_source).select("course_id"), "withdrawn"
    )
    if num_deleted:
        with store.commit("remove-source") as txn:
            txn.replace(COURSES, courses.filter(~matches_source))
            indexing.follow_removal(store, txn, deleted_ids)
            if store.has_table(NEIGHBOUR_TABLE):
                txn.replace(
                    NEIGHBOUR_TABLE,
                    remove_courses_from_lists(store.read(NEIGHBOUR_TABLE), deleted_ids),
                )
    return deleted_ids
