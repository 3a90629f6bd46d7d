"""JSON message topics backed by Kafka or Parquet files. Both are read with the ``MESSAGE`` schema."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from matchflow.schema import MESSAGE
from matchflow.storage.folders import Folder

# Keep row groups small: tasks read whole row groups, and messages compress well but are slow to parse.
MESSAGE_FILE_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.enable.dictionary#value": "false",
}

_KAFKA_SCHEME = "kafka://"
# By default, the file stream source ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "100000d"
# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all messages currently in the topic without consuming them."""

    def stream(self) -> DataFrame:
        """Stream messages starting from the earliest offset."""

    def publish(self, messages: DataFrame, name: str | None = None) -> None:
        """Publish ``key`` and ``value`` rows, preserving the order of consecutive same-key rows within a task.

        ``name`` is the delivery's idempotency key, which lets implementations that support it skip a repeated attempt.
        """


class ParquetTopic:
    """A Parquet-backed topic, for recorded feeds and for running without a broker.

    Each delivery is committed atomically as a subfolder, and each write task maps to one topic partition.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._deliveries: list[str] | None = None
        self._names: set[str] = set()

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(MESSAGE).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream messages, reading all new files in each micro-batch regardless of their age.

        File order does not reflect send order, so a backlog is never split across batches. Within the batch, jobs order
        messages by their own timestamp and position in the topic.
        """
        path = self.folder.path
        if self.folder.is_file():
            # The file stream source rejects a single file path, but accepts a glob that matches only that file.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        reader = self.folder.spark.readStream.schema(MESSAGE)
        return reader.options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        ).parquet(path)

    def publish(self, messages: DataFrame, name: str | None = None) -> None:
        """Publish one delivery. The folder listing is cached until a delivery marker reveals another publisher."""
        if self._deliveries is None or self._mark(len(self._deliveries)).exists():
            self._deliveries = self.folder.names()
            self._names = {delivery.partition("-")[2] for delivery in self._deliveries}
        if name in self._names:
            return
        offset = monotonically_increasing_id().bitwiseAND(
            _ROW_INDEX_MASK
        ) + self._next_offset(self._deliveries)
        records = messages.select(
            current_timestamp().alias("sent_at"),
            spark_partition_id().cast("long").alias("topic_partition"),
            offset.alias("topic_offset"),
            "key",
            "value",
        )
        delivery = f"{len(self._deliveries):010d}-{name or 'sent'}"
        self._mark(len(self._deliveries)).create()
        self.folder.commit(
            delivery,
            lambda staging: staging.write_parquet(records, **MESSAGE_FILE_OPTIONS),
        )
        self._deliveries.append(delivery)
        self._names.add(delivery.partition("-")[2])

    def _mark(self, delivery_number: int) -> Folder:
        return self.folder / "_deliveries" / str(delivery_number)

    def _next_offset(self, deliveries: Sequence[str]) -> int:
        """Return the next unused offset. Offsets are monotonic, so the latest non-empty delivery holds the maximum."""
        for delivery in reversed(deliveries):
            max_offset = (
                (self.folder / delivery)
                .read_parquet(MESSAGE)
                .select(F.max("topic_offset"))
                .first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
        return 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath; ``options`` are passed through to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, partition: int | None = None) -> dict[str, str]:
        """Return options to read from the earliest offset and tolerate data loss. Spark commits no offsets to Kafka."""
        subscription = (
            {"subscribe": self.name}
            if partition is None
            else {"assign": json.dumps({self.name: [partition]})}
        )
        offset_options = {"startingOffsets": "earliest", "failOnDataLoss": "false"}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **offset_options,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return options for an idempotent producer, whose retries neither duplicate nor reorder messages."""
        idempotence_options = {"kafka.enable.idempotence": "true", "kafka.acks": "all"}
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **idempotence_options,
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    def capped_stream(self, num_partitions: int, messages_per_batch: int) -> DataFrame:
        """Stream with a per-partition rate limit. Spark's limit is per source, so each partition gets its own."""
        sources = (
            self.spark.readStream.load(
                format="kafka",
                maxOffsetsPerTrigger=messages_per_batch,
                **self.read_options(n),
            )
            for n in range(num_partitions)
        )
        return from_kafka_records(reduce(DataFrame.union, sources))

    def publish(self, messages: DataFrame, name: str | None = None) -> None:
        """Publish with at-least-once semantics: a retried task resends its messages."""
        messages.select("key", "value").write.save(
            format="kafka", mode="append", **self.write_options()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the ``MESSAGE`` schema."""
    return records.selectExpr(
        "timestamp AS sent_at",
        "bigint(partition) AS topic_partition",
        "offset AS topic_offset",
        "string(key) AS key",
        "string(value) AS value",
    )


def create_empty_messages(spark: SparkSession) -> DataFrame:
    return spark.read.schema(MESSAGE).parquet()


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a Kafka topic for ``kafka://<host:port,...>/<name>``, or a Parquet topic for any other URI."""
    if not uri.startswith(_KAFKA_SCHEME):
        return ParquetTopic(Folder(spark, uri))
    servers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}<host:port>/<topic>, got {uri}")
    return KafkaTopic(spark, servers, name)
