"""Read the input tables in a data folder using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchflow.schema import COMPETITION_SEASON, HISTORY, MATCH_CATALOG
from matchflow.sources.feed import read_feed_table
from matchflow.sources.topics import ParquetTopic
from matchflow.storage.folders import Folder


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the match catalog from Parquet, or from downloaded JSON arrays if ``path`` ends in ``.json``."""
    if path.endswith(".json"):
        return spark.read.schema(MATCH_CATALOG).json(
            path, multiLine=True, mode="FAILFAST"
        )
    return Folder(spark, path).read_table(MATCH_CATALOG)


class Tables:
    """A folder of Parquet tables named ``<name>.parquet``, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def location(self, table_name: str) -> Folder:
        return self._folder / f"{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.location(table_name).read_table(schema).select(*schema.names)

    @property
    def events(self) -> DataFrame:
        """The append-only event history."""
        return self._read("match_events", HISTORY)

    @property
    def events_as_stored(self) -> DataFrame:
        """The event history with the schema inferred from its files, for schema validation jobs."""
        return self.location("match_events").read_table()

    @property
    def catalog(self) -> DataFrame:
        """One row per match, with its teams, kickoff and final score."""
        return self._read("match_catalog", MATCH_CATALOG)

    @property
    def seasons(self) -> DataFrame:
        """Competition and season names."""
        return self._read("competition_seasons", COMPETITION_SEASON)

    @property
    def feed_files(self) -> DataFrame:
        """The raw text of each match's downloaded event file."""
        return read_feed_table(self.spark, self.location("feed_files").path)

    @property
    def topic(self) -> ParquetTopic:
        """The recorded messages of the event topic."""
        return ParquetTopic(self.location("topic_messages"))
