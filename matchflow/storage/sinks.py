"""Idempotent Parquet sinks that write each batch exactly once.

Spark replays the last micro-batch after a crash. Each batch is written to a subfolder named after it, so a replayed
batch finds that its folder already exists and is a no-op.
"""

import fnmatch
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import LongType, StructType

from matchflow.storage.folders import BATCH_FOLDER_GLOB, Folder, write_partitioned


class Batch(NamedTuple):
    """A micro-batch identifier that is unique across streams.

    Spark restarts batch numbers at 0 for every new checkpoint, so ``origin``, the checkpoint's creation time in
    microseconds, distinguishes batch 0 of a rebuilt stream from batch 0 of the previous one.
    """

    origin: int
    number: int

    @property
    def name(self) -> str:
        return f"{self.origin:017d}-{self.number:010d}"

    @property
    def version(self) -> int:
        """A version number that increases monotonically across batches and checkpoints."""
        return self.origin + self.number

    @classmethod
    def named(cls, name: str) -> "Batch":
        return cls(*map(int, name.split("-")))


@contextmanager
def staged_batches(
    rows: DataFrame, folder: Folder
) -> Iterator[Callable[[Batch], Folder]]:
    """Stage ``rows`` under ``folder`` in one pass, partitioned by ``batch_no``, and yield a batch-to-folder lookup.

    Anything left in the hidden staging folder is deleted on exit.
    """
    staged = folder.stage(
        lambda staging: write_partitioned(
            rows.withColumn("batch", rows.batch_no), "batch", staging
        )
    )
    try:
        yield lambda batch: staged / f"batch={batch.number}"
    finally:
        staged.discard()


def _as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class AppendTable:
    """An append-only table."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = _as_schema(schema)

    def append(self, rows: DataFrame, batch: Batch) -> None:
        self.folder.commit(
            batch.name, lambda staging: staging.write_parquet(rows.to(self.schema))
        )

    def append_batches(self, rows: DataFrame, batches: Iterable[Batch]) -> None:
        """Write several batches in one pass and commit them one at a time. Requires a ``batch_no`` column."""
        with staged_batches(rows.to(self.schema), self.folder) as get_staged_folder:
            for batch in batches:
                if not (target := self.folder / batch.name).exists():
                    get_staged_folder(batch).move_to(target)

    def batches(self) -> list[Batch]:
        return [
            Batch.named(name)
            for name in fnmatch.filter(self.folder.names(), BATCH_FOLDER_GLOB)
        ]

    def read_batches(self, *batches: Batch) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            *((self.folder / b.name).path for b in batches)
        )

    def read(self) -> DataFrame:
        return self.folder.read_parquet(self.schema)


class _Segment(NamedTuple):
    """An :class:`UpsertTable` subfolder holding the changes for versions ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first:017d}-{self.last:017d}"


class UpsertTable:
    """A single-writer, merge-on-read table with one row per key.

    An upsert writes only the changed rows, so its cost is independent of table size; readers select the latest version
    of each key. Once there are more than ``fold_after`` segments, the recent ones are compacted into one to keep reads
    cheap. Null is a valid key value.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        fold_after: int = 30,
    ):
        self.folder = folder
        self.schema = _as_schema(schema)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in self.keys]
        self.newest_first = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        self._fold_after = fold_after
        self._written: set[_Segment] = set()

    def last_version(self) -> int:
        """Return the version of the latest upsert, or -1 for an empty table."""
        return max((segment.last for segment in self._live_parts()), default=-1)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, which must have unique keys. Stale or already committed versions are ignored."""
        segments = self._live_parts()
        latest_version = segments[-1].last if segments else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        self._write(
            _Segment(version, version),
            rows.to(self.schema).selectExpr("*", f"{version}L AS _version"),
        )
        if len(segments) >= self._fold_after:
            self._fold()

    def changes(self) -> DataFrame:
        """Return all stored row versions with their ``_version``. Each key has at most ``fold_after`` versions."""
        return self._read_parts(self._live_parts())

    def newest(self, changes: DataFrame) -> DataFrame:
        """Deduplicate a subset of :meth:`changes`, keeping the latest row for each key."""
        return (
            changes.withColumn("_age", row_number().over(self.newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def read(self, after: int = -1) -> DataFrame:
        """Return the current rows, optionally only those changed since version ``after``."""
        segments = [segment for segment in self._live_parts() if segment.last > after]
        changes = self._read_parts(segments).filter(f"_version > {after}")
        return (self.newest(changes) if len(segments) > 1 else changes).select(
            *self.schema.names
        )

    def _stored_parts(self) -> set[_Segment]:
        return {_Segment(*map(int, name.split("-"))) for name in self.folder.names()}

    def _live_parts(self) -> list[_Segment]:
        """Return the segments not superseded by compaction, oldest first."""
        active: list[_Segment] = []
        for segment in sorted(
            self._stored_parts(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def _read_parts(self, segments: Sequence[_Segment]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            StructType(list(self.schema)).add("_version", LongType())
        )
        return reader.parquet(
            *((self.folder / segment.name).path for segment in segments)
        )

    def _write(self, segment: _Segment, rows: DataFrame) -> None:
        if self.folder.commit(
            segment.name, lambda staging: staging.write_parquet(rows)
        ):
            self._written.add(segment)

    def _fold(self) -> None:
        """Compact the latest segments. An older segment is included only once the newer ones together reach its size,
        so a few changes do not rewrite a large table. Superseded segments are retained for in-flight readers until the
        next compaction, which deletes those written by this run and archives the rest in a hidden folder.
        """
        segments = self._live_parts()
        for superseded in self._stored_parts().difference(segments):
            if superseded in self._written:
                (self.folder / superseded.name).discard()
            else:
                (self.folder / superseded.name).move_to(
                    self.folder / "_replaced-parts" / superseded.name
                )
        self._written.intersection_update(segments)

        sizes = [(self.folder / segment.name).size() for segment in segments]
        while len(segments) > 2 and sizes[0] > sum(sizes[1:]):
            del segments[0], sizes[0]
        self._write(
            _Segment(segments[0].first, segments[-1].last),
            self.newest(self._read_parts(segments)),
        )
