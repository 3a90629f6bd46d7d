"""Read, load and publish downloaded event files (one per match)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, spark_partition_id

from matchflow.functions.mapping import IDENTITY_MAPPING, FieldMapping
from matchflow.functions.play import event_aggregates
from matchflow.operators.feed import (
    declared_messages,
    event_texts,
    events_and_problems,
    problems,
    verbatim_messages,
    verbatim_texts,
)
from matchflow.operators.skew import semi_join
from matchflow.schema import FEED_FILE
from matchflow.sources.topics import Topic
from matchflow.storage.folders import Folder, Snapshot, write_partitioned
from matchflow.storage.workspace import cached

log = logging.getLogger(__name__)

_UNREADABLE_WARNING = "are unreadable and were skipped"


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files stored as a Parquet table of ``match_id`` and ``body``."""
    return spark.read.schema(FEED_FILE).parquet(path)


def read_feed_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ``<match_id>.json`` files as ``match_id`` and ``body``, ignoring files with other names."""
    match_id = regexp_extract(
        "_metadata.file_name", r"\A(-?[0-9]+)\.json\z", 1
    ).try_cast("long")
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    return files.select(match_id.alias("match_id"), col("value").alias("body")).filter(
        "match_id IS NOT NULL"
    )


def load_events(
    files: DataFrame, destination: Folder, mapping: FieldMapping = IDENTITY_MAPPING
) -> DataFrame:
    """Parse each readable file once, write the typed events under ``destination`` and return them.

    Events are written to ``current/part=events``. ``unreadable`` lists files that yielded no events. ``without_xg``
    lists files with shots but no usable xG, which usually means that ``mapping`` is missing the provider's xG key.
    """
    parsed = events_and_problems(repartition_for_parsing(files), mapping)
    labeled = parsed.selectExpr(
        "*", "if(problem IS NULL, 'events', 'problems') AS part"
    )
    output = Snapshot(destination).replace(
        lambda folder: write_partitioned(labeled, "part", folder)
    )
    events = (output / "part=events").read_parquet(parsed.drop("problem").schema)
    _report_bad_files(
        problems((output / "part=problems").read_parquet(parsed.schema)),
        destination / "unreadable",
        _UNREADABLE_WARNING,
    )
    shot_stats = events.groupBy("match_id").agg(*event_aggregates("shots", "xg_values"))
    without_xg = shot_stats.filter("shots > 0 AND xg_values = 0").select(
        "match_id", "shots"
    )
    _report_bad_files(
        without_xg, destination / "without_xg", "have shots but no usable xG"
    )
    return events


def publish_matches(
    files: DataFrame,
    matches: DataFrame,
    topic: Topic,
    report_folder: Folder,
    delivery_name: str | None = None,
    mapping: FieldMapping = IDENTITY_MAPPING,
) -> None:
    """Publish each match's events to ``topic`` in order of play, listing unreadable files in ``report_folder``."""
    with cached(
        event_texts(repartition_for_parsing(semi_join(files, matches, "match_id")))
    ) as texts:
        topic.publish(declared_messages(texts, mapping), delivery_name)
        _report_bad_files(problems(texts), report_folder, _UNREADABLE_WARNING)


def publish_raw_events(
    files: DataFrame,
    topic: Topic,
    report_folder: Folder,
    delivery_name: str | None = None,
) -> None:
    """Like :func:`publish_matches`, but publish all ``files`` and keep every field, even those not in the schema."""
    with cached(verbatim_texts(repartition_for_parsing(files))) as texts:
        topic.publish(verbatim_messages(texts), delivery_name)
        _report_bad_files(problems(texts), report_folder, _UNREADABLE_WARNING)


def repartition_for_parsing(files: DataFrame) -> DataFrame:
    """Repartition ``files`` if the scan would leave most cores idle. Parsing costs far more than the shuffle."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if len(files.inputFiles()) >= parallelism:
        return files
    num_nonempty_partitions = files.select(spark_partition_id()).distinct().count()
    return (
        files
        if 2 * num_nonempty_partitions > parallelism
        else files.repartition(parallelism, "match_id")
    )


def _report_bad_files(files: DataFrame, report_folder: Folder, reason: str) -> None:
    output = Snapshot(report_folder).replace(lambda folder: folder.write_parquet(files))
    if count := output.read_parquet(files.schema).count():
        log.warning("%d event files %s; they are listed in %s", count, reason, output)
