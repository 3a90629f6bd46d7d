"""CLI subcommands. Each parameter after ``spark`` is exposed as an option of the same name."""

import os
from datetime import date, timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from matchflow.functions.clock import BATCH_INTERVAL
from matchflow.functions.mapping import IDENTITY_MAPPING, FieldMapping
from matchflow.models import match, team
from matchflow.models.store import ModelStore
from matchflow.operators import features, inspection, messages
from matchflow.operators.alerts import BIG_CHANCE_XG, MAX_SHOT_RATE
from matchflow.operators.seasons import matches_of_season
from matchflow.operators.windows import get_latest_windows
from matchflow.plans.feed import DEFAULT_COMPETITION, DEFAULT_SEASON
from matchflow.plans.registry import discover_jobs
from matchflow.schema import EVENT, HISTORY
from matchflow.session import tune_shuffle_partitions
from matchflow.sources import history as histories
from matchflow.sources.csv_export import CsvExport
from matchflow.sources.database import DatabaseTable
from matchflow.sources.feed import (
    publish_raw_events,
    load_events,
    publish_matches,
    read_feed_folder,
    read_feed_table,
)
from matchflow.sources.tables import read_catalog
from matchflow.sources.topics import KafkaTopic, open_topic
from matchflow.storage.folders import Folder
from matchflow.streaming import (
    aggregates,
    halftime,
    ingest,
    inplay,
    learning,
    monitoring,
    routing,
    unique,
)
from matchflow.streaming.fixtures import Catalog
from matchflow.streaming.health import monitor_query
from matchflow.streaming.job import FinalizingJob
from matchflow.streaming.pacing import RateLimitedJob
from matchflow.streaming.scoring import TeamScorer
from matchflow.streaming.season import run_season
from matchflow.streaming.window_tables import LiveWindows, WindowTables

PASSWORD_ENV_VAR = "MATCHFLOW_DB_PASSWORD"

StreamName = Literal[
    "dashboard",
    "alerts",
    "activity",
    "cumulative-stats",
    "unique-events",
    "new-events",
    "archive",
    "leagues",
    "rolling-xg",
    "final-counts",
    "scoreboard",
    "halftime",
    "in-play",
    "online-learning",
]


class UsageError(ValueError):
    """Raised when command-line options are missing, invalid or incompatible."""


def publish(
    spark: SparkSession,
    feed: str,
    catalog: str,
    to: str,
    report: str,
    competition: int = DEFAULT_COMPETITION,
    season: int = DEFAULT_SEASON,
    mapping: str | None = None,
) -> None:
    """Publish one season's downloaded events, in chronological order within each match."""
    matches = matches_of_season(read_catalog(spark, catalog), competition, season)
    files = _read_feed_files(spark, feed)
    topic = open_topic(spark, to)
    publish_matches(
        files,
        matches,
        topic,
        Folder(spark, report),
        mapping=_load_field_mapping(spark, mapping),
    )


def forward(spark: SparkSession, feed: str, to: str, report: str) -> None:
    """Publish all downloaded events unchanged, including fields that are not in the schema."""
    publish_raw_events(
        _read_feed_files(spark, feed), open_topic(spark, to), Folder(spark, report)
    )


def import_feed(
    spark: SparkSession, feed: str, output: str, mapping: str | None = None
) -> None:
    """Load downloaded files into an event table and report files that are unreadable or have shots but no xG."""
    load_events(
        _read_feed_files(spark, feed),
        Folder(spark, output),
        _load_field_mapping(spark, mapping),
    )


def replay(spark: SparkSession, history: str, to: str) -> None:
    """Republish stored events for other consumers."""
    open_topic(spark, to).publish(messages.encode_events(_load_history(spark, history)))


def peek(spark: SparkSession, source: str, count: int = 10) -> None:
    """Show the first messages of a topic without consuming them."""
    messages.preview_messages(open_topic(spark, source).read(), count).show(
        count, truncate=False
    )


def inspect(spark: SparkSession, history: str) -> None:
    """Show the history's event, match and team counts, and the completeness of each event field."""
    inspection.summary(_load_history(spark, history)).show()
    inspection.profile_columns(Folder(spark, history).read_table(), EVENT.names).show(
        len(EVENT), truncate=False
    )


def process(
    spark: SparkSession,
    source: str,
    history: str,
    output: str,
    checkpoint: str,
    models: str | None = None,
    catalog: str | None = None,
    base: str | None = None,
    mapping: str | None = None,
    preview: bool = False,
    interval: int | None = None,
    max_rate: int | None = None,
    partitions: int | None = None,
) -> None:
    """Run the live processor: history and team statistics, predictions with --models, windows with --catalog.

    New events are appended to any existing history, partitioned or not, and predictions include the existing events.
    """
    output_dir = Folder(spark, output)
    topic = open_topic(spark, source)
    trigger = _seconds_to_timedelta(interval)
    steps: list[ingest.Step] = [ingest.IntervalStats(output_dir / "interval_stats")]
    if catalog is not None:
        steps.append(
            LiveWindows(_load_live_catalog(spark, catalog), output_dir / "windows")
        )
    if models is not None:
        steps.append(
            TeamScorer(ModelStore(Folder(spark, models)), output_dir / "scores")
        )
    if Folder(spark, history).is_file():
        raise UsageError(
            "a single file cannot be added to: give it as --base, and a folder as --history"
        )
    event_history = histories.EventHistory(
        Folder(spark, history), base and _require_folder(spark, base)
    )
    processor = ingest.LiveProcessor(
        event_history, Folder(spark, checkpoint), steps, preview
    )
    processor.with_mapping(_load_field_mapping(spark, mapping))

    batch_limit = max_rate and max_rate * (interval or BATCH_INTERVAL.seconds)
    with processor.settings():
        if batch_limit is None:
            query = processor.start(topic.stream(), trigger)
        elif isinstance(topic, KafkaTopic):
            query = processor.start(
                topic.capped_stream(
                    _require_option(partitions, "partitions"), batch_limit
                ),
                trigger,
            )
        else:
            query = RateLimitedJob(processor, topic, batch_limit).start(trigger)
        monitor_query(query, trigger)


def stream(
    spark: SparkSession,
    job: StreamName,
    source: str,
    output: str,
    checkpoint: str,
    catalog: str | None = None,
    models: str | None = None,
    to: str | None = None,
    mapping: str | None = None,
    interval: int | None = None,
    finish: bool = False,
    max_shot_rate: float = MAX_SHOT_RATE,
    big_chance_xg: float = BIG_CHANCE_XG,
) -> None:
    """Run the selected streaming job on a topic."""
    folders = Folder(spark, output), Folder(spark, checkpoint)

    def get_catalog() -> Catalog:
        return _load_live_catalog(spark, _require_option(catalog, "catalog"))

    def get_model_store() -> ModelStore:
        return ModelStore(Folder(spark, _require_option(models, "models")))

    streaming_job = {
        "dashboard": lambda: monitoring.LiveDashboard(
            open_topic(spark, _require_option(to, "to")), *folders
        ),
        "alerts": lambda: monitoring.AnomalyAlerts(
            *folders, max_shot_rate, big_chance_xg
        ),
        "activity": lambda: aggregates.FeedActivity(*folders),
        "cumulative-stats": lambda: aggregates.CumulativeStats(*folders),
        "unique-events": lambda: unique.UniqueEvents(*folders),
        "new-events": lambda: unique.DeduplicatingIngest(
            histories.EventHistory(folders[0]), folders[1]
        ),
        "archive": lambda: ingest.MessageArchive(*folders),
        "leagues": lambda: routing.LeagueRouter(get_catalog(), *folders),
        "rolling-xg": lambda: aggregates.RollingXg(get_catalog(), *folders),
        "final-counts": lambda: aggregates.FinalWindowCounts(get_catalog(), *folders),
        "scoreboard": lambda: unique.Scoreboard(get_catalog(), *folders),
        "halftime": lambda: halftime.HalftimePredictions(
            get_catalog(), get_model_store(), *folders
        ),
        "in-play": lambda: inplay.InPlayPredictions(
            get_catalog(), get_model_store(), *folders
        ),
        "online-learning": lambda: learning.OnlineLearning(get_catalog(), *folders),
    }[job]().with_mapping(_load_field_mapping(spark, mapping))
    with streaming_job.settings():
        monitor_query(
            streaming_job.start(
                open_topic(spark, source).stream(), _seconds_to_timedelta(interval)
            ),
            _seconds_to_timedelta(interval),
        )
    streaming_job.caught_up()
    if finish and isinstance(streaming_job, FinalizingJob):
        streaming_job.finish()


def train(spark: SparkSession, history: str, models: str, min_events: int = 0) -> None:
    """Train the live team model and promote it to the current version if the history has enough events."""
    events = histories.read_history(Folder(spark, history))
    _, predictions = team.retrain_if_enough(
        events, ModelStore(Folder(spark, models)), min_events
    )
    if predictions is not None:
        team.accuracy(predictions).show()


def train_team(
    spark: SparkSession, history: str, models: str, catalog: str | None = None
) -> None:
    """Train a three-feature team model on actual results with --catalog, otherwise on balanced xG-based labels."""
    events = _load_history(spark, history)
    store = ModelStore(Folder(spark, models))
    if catalog is None:
        examples = team.balanced_examples(events)
        team.accuracy(
            team.predict_wins(examples, store.train(examples, team.BALANCED_MODEL))
        ).show()
    else:
        examples = team.result_examples(events, read_catalog(spark, catalog))
        model = store.train(examples.filter("split = 'train'"), team.RESULT_MODEL)
        team.accuracy(team.predict_wins(examples, model), "split").show()


def train_match(spark: SparkSession, history: str, catalog: str, models: str) -> None:
    """Train the match model on first-half data, save it and show its feature importances."""
    examples = match.match_examples(
        _load_history(spark, history), read_catalog(spark, catalog)
    )
    model = ModelStore(Folder(spark, models)).train(examples, match.MATCH_MODEL_CONFIG)
    if model is not None:
        match.feature_importance(spark, model).show(truncate=False)


def describe_model(spark: SparkSession, models: str) -> None:
    """Show the current model's version, training metadata and feature importances."""
    model = ModelStore(Folder(spark, models)).load()
    print(f"version {model.version}, trained at {model.trained_at}")
    match.feature_importance(spark, model).show(truncate=False)


def predict(
    spark: SparkSession,
    models: str,
    catalog: str | None = None,
    history: str | None = None,
    windows: str | None = None,
    output: str | None = None,
) -> None:
    """Predict results with the saved match model, using first-half data from --history or the latest --windows.

    Without --catalog, the first team to appear in a match's events is assumed to be the home team.
    """
    model = ModelStore(Folder(spark, models)).load()
    if windows is None:
        events = _load_history(spark, _require_option(history, "history or --windows"))
        fixtures = (
            features.infer_sides(events)
            if catalog is None
            else read_catalog(spark, catalog)
        )
        match_features = features.first_half_features(
            features.compute_first_half_totals(events), fixtures
        )
    else:
        fixtures = read_catalog(spark, _require_option(catalog, "catalog"))
        match_features = features.build_latest_window_features(
            get_latest_windows(WindowTables(Folder(spark, windows)).read()), fixtures
        )
    _deliver(
        match.prediction_report(match.predict_results(match_features, model)), output
    )


def season(
    spark: SparkSession,
    feed: str,
    catalog: str,
    output: str,
    competition: int = DEFAULT_COMPETITION,
    season: int = DEFAULT_SEASON,
) -> None:
    """Run the end-to-end pipeline for one season: publish, stream, train, then stream again with predictions."""
    matches = matches_of_season(read_catalog(spark, catalog), competition, season)
    run_season(_read_feed_files(spark, feed), matches, Folder(spark, output)).show(
        truncate=False
    )


def backfill(
    spark: SparkSession,
    history: str,
    catalog: str,
    output: str,
    since: date | None = None,
) -> None:
    """Build the five-minute window tables from the event history, or incrementally update matches with new events."""
    events = _load_history(spark, history)
    fixtures = read_catalog(spark, catalog)
    tables = WindowTables(Folder(spark, output))
    if since is None:
        tables.build(events, fixtures)
    else:
        tables.update(
            events, fixtures, histories.read_history(Folder(spark, history), since)
        )


def compact(spark: SparkSession, history: str, output: str) -> None:
    """Write a deduplicated copy of the event history."""
    histories.compact(_load_history(spark, history), Folder(spark, output))


def validate(spark: SparkSession, history: str, output: str) -> None:
    """Split the event history into valid and quarantined events, and show counts by failure reason."""
    raw_events = _prepare_input(spark, history).read_table()
    histories.quarantine(raw_events, Folder(spark, output)).set_aside.groupBy(
        "reasons"
    ).count().show(50, truncate=False)


def partition(spark: SparkSession, history: str, output: str) -> None:
    """Write a copy of the event history partitioned by write date."""
    histories.partition_by_date(_load_history(spark, history), Folder(spark, output))


def merge(spark: SparkSession, history: str, source: str, output: str) -> None:
    """Upsert a topic's events by id into a table initialized from the event history."""
    target = histories.CorrectedHistory(Folder(spark, output))
    target.start_from(_load_history(spark, history))
    target.merge(open_topic(spark, source).read())


def export_csv(
    spark: SparkSession, history: str, output: str, single_file: bool = False
) -> None:
    """Export the event history as CSV to <output>/current, replacing any previous export."""
    CsvExport(Folder(spark, output)).write(
        _load_history(spark, history).select(*HISTORY.names), single_file
    )


def export_db(
    spark: SparkSession,
    history: str,
    url: str,
    table: str = "match_events",
    user: str | None = None,
) -> None:
    """Append the event history to a database table over JDBC."""
    credentials = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {key: value for key, value in credentials.items() if value is not None}
    DatabaseTable(spark, url, table, properties).append(
        _load_history(spark, history).select(*HISTORY.names)
    )


def run(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a registered job on a folder of tables; use the "jobs" command to list available jobs."""
    jobs = discover_jobs()
    if name not in jobs:
        raise UsageError(f"there is no job named {name}")
    _deliver(jobs[name](spark, _prepare_input(spark, data).path), output)


def _require_option[Value](value: Value | None, option: str) -> Value:
    if value is None:
        raise UsageError(f"this needs --{option}")
    return value


def _read_feed_files(spark: SparkSession, feed: str) -> DataFrame:
    return (
        read_feed_table(spark, feed)
        if feed.endswith(".parquet")
        else read_feed_folder(spark, feed)
    )


def _load_history(spark: SparkSession, history: str) -> DataFrame:
    return histories.read_history(_prepare_input(spark, history))


def _require_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    if not folder.exists():
        raise UsageError(f"{path} does not exist")
    return folder


def _prepare_input(spark: SparkSession, path: str) -> Folder:
    """Return a batch command's main input folder and tune the session's shuffle partitions to its size."""
    folder = _require_folder(spark, path)
    tune_shuffle_partitions(spark, folder.size())
    return folder


def _load_live_catalog(spark: SparkSession, path: str) -> Catalog:
    """Return a loader that rereads the catalog for each micro-batch, so a running stream picks up new fixtures."""
    return partial(read_catalog, spark, path)


def _load_field_mapping(spark: SparkSession, path: str | None) -> FieldMapping:
    try:
        return (
            IDENTITY_MAPPING
            if path is None
            else FieldMapping.from_json(_require_folder(spark, path).read_text())
        )
    except ValueError as error:
        raise UsageError(f"cannot use --mapping: {error}") from error


def _seconds_to_timedelta(count: int | None) -> timedelta | None:
    return None if count is None else timedelta(seconds=count)


def _deliver(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output)


COMMANDS = (
    *(publish, forward, import_feed, replay, peek, process, stream, season),
    *(train, train_team, train_match, describe_model, predict),
    *(
        inspect,
        backfill,
        compact,
        validate,
        partition,
        merge,
        export_csv,
        export_db,
        run,
    ),
)
