"""Match catalogue lookups for running streams, and buffering of events that arrive before their fixture."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matchflow.operators.skew import lookup_join, semi_join
from matchflow.storage.carryover import BatchStateStore
from matchflow.storage.folders import Folder
from matchflow.storage.sinks import AppendTable, Batch

# A DataFrame's file listing is fixed at creation. Pass a function that reloads it so a stream picks up new fixtures.
type Catalog = DataFrame | Callable[[], DataFrame]


def current(catalog: Catalog) -> DataFrame:
    return catalog if isinstance(catalog, DataFrame) else catalog()


def get_fixtures_for(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter the catalogue to the matches in ``df``, so a batch never shuffles or broadcasts unrelated fixtures."""
    return semi_join(current(catalog), df, "match_id")


class PendingMatches:
    """Tracks matches whose event times are unknown because the catalogue lacks their kickoff, one row per match."""

    _MATCHES = (
        "match_id long, first_uncounted long, has_waited boolean, kickoff timestamp"
    )

    def __init__(self, catalog: Catalog, folder: Folder):
        self._catalog = catalog
        self._matches = BatchStateStore(folder)

    def update(self, events: DataFrame, batch: Batch) -> DataFrame:
        """Return the batch's matches and the pending ones with their kickoffs, saved so retries are deterministic."""
        previous = self._matches.rows(
            self._matches.last_number(before=batch.version), self._MATCHES
        )
        pending = previous.filter("kickoff IS NULL").selectExpr(
            "match_id", "first_uncounted", "true AS has_waited"
        )
        arrivals = pending.union(
            events.filter("match_id IS NOT NULL").selectExpr(
                "match_id", "arrival_no", "false"
            )
        )
        matches = arrivals.groupBy("match_id").agg(
            F.min("first_uncounted").alias("first_uncounted"),
            F.max("has_waited").alias("has_waited"),
        )
        kickoffs = get_fixtures_for(arrivals, self._catalog).select(
            "match_id", "kickoff"
        )
        self._matches.leave(
            batch.version, {}, matches.join(kickoffs, "match_id", "left")
        )
        return self._matches.rows(batch.version, self._MATCHES)


def filter_pending_events(events: DataFrame, ready: DataFrame) -> DataFrame:
    """Return the ``events`` of the matches in ``ready`` that have arrived since their match became pending."""
    joined = lookup_join(
        semi_join(events, ready, "match_id"),
        ready.select("match_id", "first_uncounted"),
        "match_id",
    )
    return joined.filter("arrival_no >= first_uncounted").select(*events.columns)


class PendingEventBuffer:
    """Buffers events until the first batch after their kickoff is known, for streams without an event history.

    Buffered events are written once, and read only by a batch in which a pending match gets its kickoff.
    """

    def __init__(self, catalog: Catalog, folder: Folder):
        self._waitlist = PendingMatches(catalog, folder / "matches")
        self._held = folder / "events"

    def admit(self, events: DataFrame, batch: Batch) -> tuple[DataFrame, DataFrame]:
        """Buffer events without a kickoff. Return the batch's events plus any released ones, and the known kickoffs."""
        tagged = events.withColumn("arrival_no", lit(batch.version).cast("long"))
        matches = self._waitlist.update(tagged, batch)
        buffer = AppendTable(self._held, tagged.schema)
        early = semi_join(tagged, matches.filter("kickoff IS NULL"), "match_id")
        ready = matches.dropna(subset="kickoff")
        if not early.isEmpty():
            buffer.append(early, batch)
        if not ready.filter("has_waited").isEmpty():
            events = events.union(
                filter_pending_events(buffer.read(), ready).select(*events.columns)
            )
        return events, ready.select("match_id", "kickoff")
