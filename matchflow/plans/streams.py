"""Streaming jobs that run to the end of the recorded topic. Each returns the final contents of its sink."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from matchflow.functions.clock import BATCH_INTERVAL, timestamp_literal
from matchflow.functions.play import sum_partial_aggregates
from matchflow.operators.alerts import BIG_CHANCE_XG, MAX_SHOT_RATE
from matchflow.operators.copies import deduplicate_keep_first
from matchflow.plans.common_sql import (
    DASHBOARD_METRICS,
    LIVE_METRICS,
    SHOTS,
    TOPIC_EVENTS,
    floor_time_sql,
    window_metrics_sql,
    with_time_columns_sql,
)
from matchflow.sources.history import EventHistory
from matchflow.sources.tables import Tables
from matchflow.sources.topics import ParquetTopic
from matchflow.storage.workspace import create_work_folder
from matchflow.streaming.aggregates import (
    CumulativeStats,
    FeedActivity,
    FinalWindowCounts,
    RollingXg,
)
from matchflow.streaming.drill import recovery_drill
from matchflow.streaming.ingest import IntervalStats, LiveProcessor, MessageArchive
from matchflow.streaming.monitoring import AnomalyAlerts, LiveDashboard
from matchflow.streaming.pacing import RateLimitedJob
from matchflow.streaming.replay import Replay, get_sent_time_range
from matchflow.streaming.routing import LeagueRouter
from matchflow.streaming.unique import DeduplicatingIngest, Scoreboard, UniqueEvents
from matchflow.streaming.window_tables import LiveWindows

_INTERVAL_EVENTS = (
    f"(SELECT *, {floor_time_sql('sent_at', 10)} AS batch_start FROM {TOPIC_EVENTS})"
)

_DEDUPLICATED_MESSAGES = f"""(
    SELECT * FROM {TOPIC_EVENTS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at, topic_partition, topic_offset) = 1
)"""


def stream_process_events(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Run the live processor: append events to the history and compute team statistics per 10-second interval."""
    work_dir = create_work_folder(spark, "live-processor")
    stats = IntervalStats(work_dir / "interval-stats")
    processor = LiveProcessor(
        EventHistory(work_dir / "history"), work_dir / "checkpoint", [stats], preview
    )
    processor.drain(Tables(spark, data_dir).topic.stream())
    return stats.read()


STREAM_PROCESS_EVENTS_SQL = (
    f"SELECT batch_start, team, {LIVE_METRICS} FROM {_INTERVAL_EVENTS} GROUP BY ALL"
)


def stream_window_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the five-minute possession, xG and passing window tables from the stream."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark, "live-windows")
    windows = LiveWindows(tables.catalog, work_dir / "windows")
    LiveProcessor(
        EventHistory(work_dir / "history"), work_dir / "checkpoint", [windows]
    ).drain(tables.topic.stream())
    return windows.tables.read()


STREAM_WINDOW_TABLES_SQL = f"SELECT * FROM {window_metrics_sql(TOPIC_EVENTS)}"


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with a simulated crash and restart, then summarize the offsets written to the history."""
    work_dir = create_work_folder(spark, "recovery-drill")
    history = EventHistory(work_dir / "history")
    replay = Replay.in_sending_order(
        Tables(spark, data_dir).topic.read(), work_dir / "replay"
    )
    recovery_drill(replay, history, work_dir / "checkpoint")
    return (
        history.read()
        .groupBy("topic_partition", "match_id")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("topic_offset").alias("distinct_offsets"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
        )
    )


STREAM_RESTART_RECOVERY_SQL = f"""
    SELECT topic_partition, match_id, count(*) AS stored_rows, count(*) AS distinct_offsets,
           min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
    FROM {TOPIC_EVENTS}
    GROUP BY ALL
"""


def stream_continue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream to a copy of the history in two separately checkpointed runs. Corrections take precedence."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark, "continued-history")
    (work_dir / "history").write_parquet(tables.events)
    history = EventHistory(work_dir / "history")
    messages = tables.topic.read()
    is_early = col("sent_at") <= timestamp_literal(
        sum(get_sent_time_range(messages)) // 2
    )
    for run_name, condition in (("early", is_early), ("late", ~is_early)):
        replay = Replay.in_sending_order(
            messages.filter(condition), work_dir / f"{run_name}-replay", deliveries=2
        )
        replay.play(LiveProcessor(history, work_dir / f"{run_name}-checkpoint"))
    position_cols = "arrival_no", "batch_id", "topic_partition", "topic_offset"
    return history.read().select(
        *position_cols, "id", "match_id", "index", "period", "type", "team", "shot_xg"
    )


# Excludes batch IDs, which depend on how the messages are delivered.
CONTINUED_HISTORY_SQL = f"""
    SELECT arrival_no, NULL::BIGINT AS topic_partition, NULL::BIGINT AS topic_offset,
           id, match_id, index, period, type, team, shot_xg
    FROM match_events
    UNION ALL
    SELECT (SELECT coalesce(max(arrival_no), 0) FROM match_events)
               + row_number() OVER (ORDER BY sent_at, topic_partition, topic_offset),
           topic_partition, topic_offset, id, match_id, index, period, type, team, shot_xg
    FROM {TOPIC_EVENTS}
"""


def stream_reprocess_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic twice, the second time with a new checkpoint, and count events per match at each stage."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark, "reprocessing")
    (work_dir / "start").write_parquet(deduplicate_keep_first(tables.events))
    history = EventHistory(work_dir / "history", base=work_dir / "start")

    def ingest_new_events(checkpoint: str) -> DataFrame:
        existing_batches = set(history.streamed.batches())
        DeduplicatingIngest(history, work_dir / checkpoint).drain(tables.topic.stream())
        return history.streamed.read_batches(
            *(
                batch
                for batch in history.streamed.batches()
                if batch not in existing_batches
            )
        )

    def to_partial_counts(events: DataFrame, count_cols: list[str]) -> DataFrame:
        return events.select(
            "match_id", *(lit(1).alias(col_name) for col_name in count_cols)
        )

    # Stored rows are immutable, so each is read once and counted in the stage that added it and all later stages.
    count_cols = ["events_before", "events_after_first_run", "events_after_second_run"]
    counts = to_partial_counts(history.read(), count_cols)
    counts = counts.unionByName(
        to_partial_counts(ingest_new_events("checkpoint"), count_cols[1:]),
        allowMissingColumns=True,
    )
    counts = counts.unionByName(
        to_partial_counts(ingest_new_events("new-checkpoint"), count_cols[2:]),
        allowMissingColumns=True,
    )
    return counts.groupBy("match_id").agg(*sum_partial_aggregates(*count_cols))


STREAM_REPROCESS_TOPIC_SQL = f"""
    WITH stored AS (
        SELECT id, match_id FROM match_events WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no) = 1
    )
    SELECT match_id, count(*) FILTER (old) AS events_before, count(*) AS events_after_first_run,
           count(*) AS events_after_second_run
    FROM (
        SELECT match_id, true AS old FROM stored
        UNION ALL
        SELECT match_id, false FROM {_DEDUPLICATED_MESSAGES} ANTI JOIN stored USING (id)
    )
    GROUP BY match_id
"""


def stream_route_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events by competition, quarantine invalid messages, and buffer events until their match is in the catalog."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark, "leagues")
    job = LeagueRouter(
        lambda: tables.catalog, work_dir / "routed", work_dir / "checkpoint"
    )
    job.drain(tables.topic.stream())
    routing_cols = (
        "topic_partition",
        "topic_offset",
        "status",
        "competition_id",
        "season_id",
    )
    return job.read().select(*routing_cols, "id", "match_id", "type", "team", "shot_xg")


STREAM_ROUTE_LEAGUES_SQL = f"""
    SELECT topic_partition, topic_offset,
           CASE WHEN document IS NULL THEN 'unreadable' WHEN match_id IS NULL THEN 'no_match'
                WHEN competition_id IS NULL THEN 'waiting' ELSE 'routed' END AS status,
           competition_id, season_id, id, match_id, type, team, shot_xg
    FROM {TOPIC_EVENTS} LEFT JOIN match_catalog USING (match_id)
"""


def stream_rate_limit(
    spark: SparkSession,
    data_dir: str,
    messages_per_second: int = 100,
    interval: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Consume the topic in back-to-back batches with a per-partition rate limit, and summarize each batch's output."""
    work_dir = create_work_folder(spark, "rate-limit")
    job = MessageArchive(work_dir / "archive", work_dir / "checkpoint")
    RateLimitedJob(
        job,
        Tables(spark, data_dir).topic,
        int(messages_per_second * interval.total_seconds()),
    ).drain()
    return (
        job.read()
        .groupBy("batch_no", "topic_partition")
        .agg(
            count("*").alias("messages"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
        )
    )


STREAM_RATE_LIMIT_SQL = """
    SELECT batch_no, topic_partition, count(*) AS messages, min(topic_offset) AS first_offset,
           max(topic_offset) AS last_offset
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset) - 1) // 1000 AS batch_no
        FROM topic_messages
    )
    GROUP BY ALL
"""


def stream_cumulative_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the running event count and mean xG per match and team."""
    work_dir = create_work_folder(spark, "cumulative-stats")
    job = CumulativeStats(work_dir / "stats", work_dir / "checkpoint")
    job.drain(Tables(spark, data_dir).topic.stream())
    return job.read()


STREAM_CUMULATIVE_STATS_SQL = f"""
    SELECT match_id, team, count(*) AS event_count, avg(shot_xg) AS avg_xg, max(sent_at) AS last_sent_at
    FROM {TOPIC_EVENTS}
    WHERE match_id IS NOT NULL
    GROUP BY ALL
"""


def stream_rolling_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track attacking momentum: each team's shots and xG over a 15-minute window that slides every five minutes."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark, "rolling-xg")
    job = RollingXg(tables.catalog, work_dir / "momentum", work_dir / "checkpoint")
    job.drain(tables.topic.stream())
    return job.read()


STREAM_ROLLING_XG_SQL = f"""
    SELECT match_id, team, opening AS window_start, opening + INTERVAL 15 MINUTE AS window_end,
           count(*) AS shots_count, coalesce(sum(shot_xg), 0) AS total_xg
    FROM (SELECT *, window_start - to_minutes(unnest([0, 5, 10])) AS opening FROM {with_time_columns_sql(TOPIC_EVENTS)})
    WHERE type = 'Shot' AND team IS NOT NULL AND event_time IS NOT NULL
    GROUP BY match_id, team, opening
"""


def stream_approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, active matches and active players per minute. Distinct counts are approximate to keep state small."""
    work_dir = create_work_folder(spark, "feed-activity")
    job = FeedActivity(work_dir / "activity", work_dir / "checkpoint")
    job.drain(Tables(spark, data_dir).topic.stream())
    return job.read()


# The exact counts that stream_approx_active_players approximates.
EXACT_FEED_ACTIVITY_SQL = f"""
    SELECT {floor_time_sql("sent_at", 60)} AS minute_start, count(*) AS messages,
           count(DISTINCT match_id) AS active_matches,
           count(DISTINCT (team, player)) FILTER (team IS NOT NULL AND player IS NOT NULL) AS active_players
    FROM {TOPIC_EVENTS}
    GROUP BY ALL
"""


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit final event counts per team and five-minute window, using a five-minute watermark for late events."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark, "final-window-counts")
    job = FinalWindowCounts(
        tables.catalog, work_dir / "counts", work_dir / "checkpoint"
    )
    Replay.in_sending_order(tables.topic.read(), work_dir / "replay").play(job)
    job.finish()
    return job.read()


# Lower and upper bounds on the counts from stream_late_events, regardless of micro-batch boundaries.
WINDOW_COUNT_BOUNDS_SQL = f"""
    SELECT match_id, team, window_start, count(*) FILTER (event_time + INTERVAL 5 MINUTE > front) AS timely_events,
           count(*) AS all_events
    FROM (
        SELECT *, max(event_time) OVER (ORDER BY sent_at) AS front
        FROM {with_time_columns_sql(TOPIC_EVENTS)}
        WHERE event_time IS NOT NULL AND team IS NOT NULL
    )
    GROUP BY ALL
"""


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish team dashboard metrics to a topic for each 10-second interval and keep a snapshot of the latest."""
    work_dir = create_work_folder(spark, "live-dashboard")
    job = LiveDashboard(
        ParquetTopic((work_dir / "published").create()),
        work_dir / "snapshot",
        work_dir / "checkpoint",
    )
    job.drain(Tables(spark, data_dir).topic.stream())
    job.finish()
    return job.read()


STREAM_LIVE_DASHBOARD_SQL = f"""
    SELECT batch_start, team, {DASHBOARD_METRICS}, batch_start = max(batch_start) OVER () AS in_snapshot
    FROM {_INTERVAL_EVENTS}
    GROUP BY batch_start, team
"""


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    max_shot_rate: float = MAX_SHOT_RATE,
    big_chance_xg: float = BIG_CHANCE_XG,
) -> DataFrame:
    """Emit alerts for 10-second intervals with an unusually high shot rate or a high-xG chance."""
    work_dir = create_work_folder(spark, "anomaly-alerts")
    job = AnomalyAlerts(
        work_dir / "alerts", work_dir / "checkpoint", max_shot_rate, big_chance_xg
    )
    job.drain(Tables(spark, data_dir).topic.stream())
    job.finish()
    return job.read()


STREAM_ANOMALY_ALERTS_SQL = f"""
    WITH events AS {_INTERVAL_EVENTS}
    SELECT batch_start, 'big_chance' AS alert, shot_xg AS metric, match_id, index, player
    FROM events
    WHERE shot_xg > 0.8
    QUALIFY row_number() OVER (
        PARTITION BY batch_start
        ORDER BY shot_xg DESC, match_id NULLS LAST, index NULLS LAST, topic_partition, topic_offset
    ) = 1
    UNION ALL
    SELECT batch_start, 'shot_rate', {SHOTS} / count(*), NULL, NULL, NULL
    FROM events
    GROUP BY batch_start
    HAVING 100 * {SHOTS} > 15 * count(*)
"""


def stream_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by event ID, keeping the first message for each event."""
    work_dir = create_work_folder(spark, "unique-events")
    fields = ["match_id", "index", "type", "team", "shot_xg"]
    job = UniqueEvents(work_dir / "events", work_dir / "checkpoint", fields)
    job.drain(Tables(spark, data_dir).topic.stream())
    return job.read().select(
        "id", "topic_partition", "topic_offset", "sent_at", *fields
    )


STREAM_UNIQUE_EVENTS_SQL = f"""
    SELECT id, topic_partition, topic_offset, sent_at, match_id, index, type, team, shot_xg FROM {_DEDUPLICATED_MESSAGES}
"""


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a per-match scoreboard of goals, xG and the current minute, tolerating duplicate or out-of-order events."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark, "scoreboard")
    job = Scoreboard(tables.catalog, work_dir / "board", work_dir / "checkpoint")
    job.drain(tables.topic.stream())
    return job.read()


STREAM_LIVE_SCOREBOARD_SQL = f"""
    SELECT match_id, home_team, away_team,
           count(*) FILTER (team = home_team AND type = 'Shot' AND shot_outcome = 'Goal') AS home_goals,
           count(*) FILTER (team = away_team AND type = 'Shot' AND shot_outcome = 'Goal') AS away_goals,
           coalesce(sum(shot_xg) FILTER (team = home_team AND type = 'Shot'), 0) AS home_xg,
           coalesce(sum(shot_xg) FILTER (team = away_team AND type = 'Shot'), 0) AS away_xg,
           last(period ORDER BY index, id) FILTER (index IS NOT NULL) AS period,
           last(minute ORDER BY index, id) FILTER (index IS NOT NULL) AS minute
    FROM {_DEDUPLICATED_MESSAGES} JOIN match_catalog USING (match_id)
    GROUP BY match_id, home_team, away_team
"""
