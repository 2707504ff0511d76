"""Accessors for the input tables in a data directory and the derived inputs that queries share."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from courseloom.ingest.feeds import union_feeds
from courseloom.ingest.header import map_records
from courseloom.ingest.positional import AllowedLabels, map_lines
from courseloom.recommend.features import Features
from courseloom.search.index import Analyzer
from courseloom.search.matching import SearchableCatalog
from courseloom.sources.store import Store, create_scratch_store
from courseloom.sources.tables import read_table, stream_table

# Fixed defaults for the run time and the incremental refresh cutoff keep queries reproducible.
RUN_TIME = datetime(2025, 2, 1, tzinfo=UTC)
LAST_RECOMMENDATION_RUN = datetime(2024, 11, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Inputs:
    """A directory with one Parquet file or folder per table in `courseloom.schema.TABLE_SCHEMAS`."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_table(self.spark, self.data_dir, name)

    def courses(self) -> DataFrame:
        """Read the course catalog."""
        return self.table("courses")

    def lists(self) -> DataFrame:
        """Read the neighbour lists currently being served."""
        return self.table("stored_neighbours")

    def store(self, location: str | None = None) -> Store:
        """Return the store at `location`, or a new scratch store, seeded with the input catalog."""
        store = (
            Store(self.spark, location)
            if location
            else create_scratch_store(self.spark)
        )
        return store.seeded(courses=self.courses())

    def labels(self) -> AllowedLabels:
        """Load the allowed labels for the campus import."""
        return AllowedLabels.from_table(self.table("allowed_labels"))

    def market_rows(self) -> DataFrame:
        """Return the mapped rows of the header feed."""
        return map_records(self.table("header_feed"))

    def campus_rows(self) -> DataFrame:
        """Return the mapped rows of the positional feed."""
        return map_lines(self.table("positional_feed"), self.labels())

    def feed_rows(self) -> DataFrame:
        """Union the mapped rows of both feeds."""
        return union_feeds(self.market_rows(), self.campus_rows())

    def analyzer(self) -> Analyzer:
        """Build the search analyzer from the stop word and stem tables."""
        return Analyzer(self.table("stop_words"), self.table("word_stems"))

    def searchable(self) -> SearchableCatalog:
        """Return the catalog with a newly built search index."""
        return SearchableCatalog.build(self.courses(), self.analyzer())

    def features(self) -> Features:
        """Fit TF-IDF features on the catalog."""
        return Features.of_catalog(self.courses(), self.table("stop_words"))
