"""Folders on any Hadoop-compatible file system, written atomically so that readers never see partial output.

Output is written to a hidden staging folder and then renamed into place. This requires a file system with atomic
renames, as do Spark's streaming checkpoints.
"""

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from matchflow.session import default_settings

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_PARTITION_FOLDER_GLOB = "*=*"
# Matches the subfolders that streaming jobs write, one per micro-batch.
BATCH_FOLDER_GLOB = f"{'[0-9]' * 17}-{'[0-9]' * 10}"


class Folder:
    """A path on the cluster's file system. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def is_on_mounted_disk(self) -> bool:
        return self._file_system.getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """List entry names in sorted order, skipping hidden entries as Spark's readers do."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not move {self} to {target}")

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._location, epoch_millis, -1)

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches the glob ``pattern``. The listing stays in the JVM."""
        return bool(self._file_system.globStatus((self / pattern)._location))

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """All Parquet files at or below this path, whatever their folders are called; no rows if it does not exist."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(self.path) if self.exists() else reader.parquet()

    def read_table(self, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table from any writer, inferring the schema if ``schema`` is not given.

        Hive-style ``column=value`` folders become partition columns, which follow the data columns and support
        partition pruning. Micro-batch folders written alongside the partitions are included.
        """

        def create_reader() -> DataFrameReader:
            return self.spark.read if schema is None else self.spark.read.schema(schema)

        if not self.holds(_PARTITION_FOLDER_GLOB):
            return create_reader().parquet(self.path, recursiveFileLookup=True)
        df = (
            create_reader()
            .option("basePath", self.path)
            .parquet((self / _PARTITION_FOLDER_GLOB).path)
        )
        if self.holds(BATCH_FOLDER_GLOB):
            df = df.unionByName(
                create_reader().parquet((self / BATCH_FOLDER_GLOB).path),
                allowMissingColumns=True,
            )
        return (
            df
            if schema is None
            else df.select(*dict.fromkeys([*schema.names, *df.columns]))
        )

    def write_parquet(self, df: DataFrame, **options: str) -> None:
        """Write a new Parquet folder. No ``_SUCCESS`` marker is written, since output is complete once visible."""
        df.write.options(**options).option(_SUCCESS_MARKER_SETTING, False).parquet(
            self.path
        )

    def stage(self, write_fn: Callable[["Folder"], None]) -> "Folder":
        """Call ``write_fn`` with a new hidden staging path inside this folder, and return that path."""
        staging = self / f"_staging-{uuid.uuid4().hex}"
        try:
            write_fn(staging)
        except Exception:
            staging.discard()
            raise
        return staging

    def commit(self, name: str, write_fn: Callable[["Folder"], None]) -> bool:
        """Create the entry ``name`` atomically. If it already exists, do nothing and return False."""
        target = self / name
        if target.exists():
            return False
        self.stage(write_fn).move_to(target)
        return True

    def discard(self) -> None:
        """Delete the path recursively. Use only for paths that the caller created in this run."""
        self._file_system.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Like :meth:`discard`, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._location)


class Snapshot:
    """An output stored at ``<folder>/current`` and fully replaced on each write.

    The new version is fully staged before the swap, so a failed job leaves the previous version in place. ``current``
    is missing only between the two renames. A version that this instance did not write is never deleted: it is archived
    next to ``current`` under a hidden name.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.current = folder / "current"
        self._wrote_current = False

    def replace(self, write_fn: Callable[[Folder], None]) -> Folder:
        staged = self.folder.stage(write_fn)
        backup = self.folder / f"_replaced-{uuid.uuid4().hex}"
        if self.current.exists():
            self.current.move_to(backup)
        staged.move_to(self.current)
        if self._wrote_current:
            backup.discard()
        self._wrote_current = True
        return self.current


def write_partitioned(
    df: DataFrame, partition_col: str, folder: Folder, **options: str
) -> None:
    """Write Parquet partitioned by ``partition_col``, using concurrent output writers to avoid a sort."""
    with default_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}
    ):
        df.write.options(**options).partitionBy(partition_col).parquet(folder.path)
