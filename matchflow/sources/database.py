"""Parallel JDBC reads and writes for relational database tables."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from matchflow.settings import DATABASE_CONNECTIONS
from matchflow.storage.workspace import create_work_folder

log = logging.getLogger(__name__)

URL_SETTING = "spark.matchflow.database.url"
_CREDENTIAL_SETTINGS = {
    "user": "spark.matchflow.database.user",
    "password": "spark.matchflow.database.password",
}
_ROWS_PER_ROUND_TRIP = "10000"
_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. ``properties`` holds the credentials and any other Spark JDBC options."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def max_connections(self) -> int:
        return DATABASE_CONNECTIONS.of(self.spark)

    def exists(self) -> bool:
        """Return whether the table is readable. Connection errors return False and surface on the next write."""
        try:
            self.spark.read.jdbc(self.url, self.name, properties=dict(self.properties))
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def append(self, df: DataFrame) -> None:
        """Append ``df`` exactly once, creating the table if needed. Existing rows are preserved.

        A task lost just after its commit is retried and inserts duplicates. Rows are therefore loaded into a new table,
        where the row count can be validated and the load retried. If the target already exists, the new table serves as
        a staging table and is copied into it with a single INSERT.
        """
        if not self.exists():
            self._load_new(df)
            return
        staging = replace(self, name=f"{self.name}_load_{uuid.uuid4().hex[:8]}")
        staging._load_new(df)
        try:
            columns = self._quoted(df.columns)
            self._execute(
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging.name}"
            )
        finally:
            self._execute(f"DROP TABLE {staging.name}")

    def read(self, split_by: str) -> DataFrame:
        """Read the full table in parallel, range-partitioned on the integer column ``split_by``."""
        column = self._quoted([split_by])
        min_value, max_value = self._integers(f"MIN({column})", f"MAX({column})")
        properties = {"fetchsize": _ROWS_PER_ROUND_TRIP, **self.properties}
        return self.spark.read.jdbc(
            self.url,
            self.name,
            split_by,
            min_value,
            max_value + 1,
            self.max_connections,
            properties=properties,
        )

    def _load_new(self, df: DataFrame) -> None:
        """Create the table and load ``df``, retrying on a row count mismatch. Drop the table if the load fails."""
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            # This fails if another writer created the table concurrently, so we only ever drop our own table below.
            self._write(df.limit(0), "errorifexists")
            loaded_count = None
            try:
                self._write(df, "append")
                (loaded_count,) = self._integers("COUNT(*)")
            finally:
                if loaded_count != expected_count:
                    self._execute(f"DROP TABLE {self.name}")
            if loaded_count == expected_count:
                return
            log.warning(
                "%s received %d rows instead of %d",
                self.name,
                loaded_count,
                expected_count,
            )
        raise RuntimeError(
            f"could not load exactly {expected_count} rows into {self.name} in {_MAX_LOAD_ATTEMPTS} attempts"
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        properties = {
            "batchsize": _ROWS_PER_ROUND_TRIP,
            "numPartitions": str(self.max_connections),
            **self.properties,
        }
        df.write.jdbc(self.url, self.name, mode, properties)

    def _execute(self, statement: str) -> None:
        with self._connect() as connection:
            connection.createStatement().executeUpdate(statement)

    def _integers(self, *aggregates: str) -> list[int]:
        """Evaluate integer SQL aggregates over the table in the database, returning 0 for NULL."""
        query = f"SELECT {', '.join(aggregates)} FROM {self.name}"
        with self._connect() as connection, closing(
            connection.createStatement().executeQuery(query)
        ) as result:
            result.next()
            return [result.getLong(index) for index in range(1, len(aggregates) + 1)]

    def _quoted(self, columns: Sequence[str]) -> str:
        with self._connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return ", ".join(f"{quote}{name}{quote}" for name in columns)

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        """Open a raw JDBC connection for statements that Spark's reader and writer cannot execute."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def get_configured_table(spark: SparkSession, name: str) -> DatabaseTable:
    """Return the table ``name`` in the database configured for the session.

    If none is configured, local mode falls back to a new embedded Derby database, which ships with Spark, opens no port
    and lasts for the session. It is not accessible to other processes, so it cannot be used on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url is not None:
        credentials = {
            key: spark.conf.get(setting, None)
            for key, setting in _CREDENTIAL_SETTINGS.items()
        }
        return DatabaseTable(
            spark,
            url,
            name,
            {key: value for key, value in credentials.items() if value is not None},
        )
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    return DatabaseTable(spark, create_embedded_database(spark), name)


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-process Derby database."""
    work_folder = create_work_folder(spark, "database")
    if not work_folder.is_on_mounted_disk():
        raise RuntimeError(
            f"an embedded database cannot lie in {work_folder}; set {URL_SETTING}"
        )
    local_path = urlparse(work_folder.path).path
    spark._jvm.System.setProperty("derby.stream.error.file", f"{local_path}/derby.log")
    return f"jdbc:derby:directory:{local_path}/reports;create=true"
