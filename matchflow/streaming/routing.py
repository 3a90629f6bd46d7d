"""Route events from one topic to per-league tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from matchflow.operators.messages import parse_events
from matchflow.operators.skew import lookup_join
from matchflow.schema import EVENT, MESSAGE_POSITION, ROUTED_EVENT
from matchflow.storage.folders import Folder, write_partitioned
from matchflow.storage.sinks import Batch
from matchflow.storage.workspace import cached
from matchflow.streaming.fixtures import Catalog, current, get_fixtures_for
from matchflow.streaming.job import StreamJob

_QUARANTINE, _WAITING = "quarantine", "waiting"


class LeagueRouter(StreamJob):
    """Routes each message to exactly one destination under ``output`` and records the reason in ``status``.

    ``leagues/<competition_id>`` holds a competition's history. ``quarantine`` holds the raw ``value`` of messages with
    status ``unreadable`` or ``no_match``. ``waiting`` holds pending events whose match is missing from the catalog;
    they are retried when the catalog has grown, and when the stream starts or has caught up.

    Messages are first partitioned by destination into a hidden staging folder that is committed atomically. Each
    partition is then moved to its destination, so crash recovery applies the same routing even if the catalog has
    since changed.
    """

    def __init__(self, catalog: Catalog, output: Folder, checkpoint: Folder):
        super().__init__(checkpoint)
        self._catalog = catalog
        self._output = output
        self._fixture_count = 0
        self._sorted_last: Folder | None = None

    def prepare(self) -> None:
        self.release()

    def caught_up(self) -> None:
        self.release()

    def plan(self, messages: DataFrame) -> DataFrame:
        error_status = when(~col("is_readable"), "unreadable").when(
            col("match_id").isNull(), "no_match"
        )
        raw_value = when(error_status.isNotNull(), col("value")).alias("value")
        events = parse_events(messages, mapping=self.mapping)
        return events.select(
            *MESSAGE_POSITION.names,
            error_status.alias("status"),
            raw_value,
            *EVENT.names,
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        if current(self._catalog).count() != self._fixture_count:
            self.release()
        with cached(batch_df):
            staging_dir = self._route(
                batch_df, batch.name, self._waiting_list(self._releases()) / batch.name
            )
        # An empty staging folder marks its batch as complete, and is only needed until the next batch completes.
        if self._sorted_last is not None:
            self._sorted_last.discard()
        self._sorted_last = staging_dir

    def release(self) -> None:
        """Route pending events whose match is now in the catalog, and move the rest to a new ``waiting`` folder."""
        self._fixture_count = current(self._catalog).count()
        release_number = self._releases() + 1
        pending_events = self.waiting()
        name = f"release-{release_number:010d}"
        if (self._output / "_sorting" / name).exists() or not get_fixtures_for(
            pending_events, self._catalog
        ).isEmpty():
            unrouted_events = pending_events.drop(
                "competition_id", "season_id"
            ).withColumn("status", lit(None).cast("string"))
            self._route(unrouted_events, name, self._waiting_list(release_number))
            self._waiting_list(release_number).create()
            self._waiting_list(release_number - 1).move_to(
                self._output / _WAITING / f"_before-{name}"
            )

    def league(self, competition_id: int) -> DataFrame:
        return (self._output / "leagues" / str(competition_id)).read_parquet(
            ROUTED_EVENT
        )

    def quarantined(self) -> DataFrame:
        return (self._output / _QUARANTINE).read_parquet(ROUTED_EVENT)

    def waiting(self) -> DataFrame:
        return self._waiting_list(self._releases()).read_parquet(ROUTED_EVENT)

    def read(self) -> DataFrame:
        """Return the union of routed, quarantined and pending messages."""
        return (
            (self._output / "leagues")
            .read_parquet(ROUTED_EVENT)
            .union(self.quarantined())
            .union(self.waiting())
        )

    def _releases(self) -> int:
        return max(map(int, (self._output / _WAITING).names()), default=0)

    def _waiting_list(self, release_number: int) -> Folder:
        return self._output / _WAITING / f"{release_number:010d}"

    def _route(
        self, events: DataFrame, name: str, pending_dir: Folder
    ) -> Folder | None:
        """Route ``events`` idempotently under ``name``. Return the emptied staging folder if this call created it."""

        def stage_events(temp_dir: Folder) -> None:
            seasons = get_fixtures_for(events, self._catalog).select(
                "match_id", "competition_id", "season_id"
            )
            enriched = lookup_join(events, seasons, "match_id", "left")
            destination = when(col("status").isNotNull(), _QUARANTINE).otherwise(
                col("competition_id").cast("string")
            )
            status = expr(
                f"coalesce(status, if(competition_id IS NULL, '{_WAITING}', 'routed'))"
            )
            routed = enriched.withColumns(
                {"place": coalesce(destination, lit(_WAITING)), "status": status}
            )
            write_partitioned(
                routed.select(*ROUTED_EVENT.names, "place"), "place", temp_dir
            )

        is_new = (self._output / "_sorting").commit(name, stage_events)
        staging_dir = self._output / "_sorting" / name
        # The waiting partition sorts last, so a new waiting folder appears only after all other partitions have moved.
        for partition in staging_dir.names():
            destination = partition.removeprefix("place=")
            table_dir = (
                self._output / destination
                if destination == _QUARANTINE
                else self._output / "leagues" / destination
            )
            (staging_dir / partition).move_to(
                pending_dir if destination == _WAITING else table_dir / name
            )
        return staging_dir if is_new else None
