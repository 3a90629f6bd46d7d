"""Size thresholds for choosing between execution strategies. None of them affects results.

Each is a regular Spark configuration property, for example ``--conf spark.matchflow.hotKeyRows=1000000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with at most this many rows are never split across tasks in joins and running totals, however small the table.
HOT_KEY_ROWS = Limit("spark.matchflow.hotKeyRows", 20_000)

# Lookup tables larger than this are shuffled instead of broadcast.
BROADCAST_BYTES = Limit("spark.matchflow.broadcastBytes", 48 * 1024 * 1024)

# Lookups of up to this many keys use a pushdown filter, which lets Parquet skip row groups; larger ones use a join.
FILTER_KEYS = Limit("spark.matchflow.filterKeys", 500)

# Graphs with more edges than this are processed with iterative joins instead of in a single task.
TASK_GRAPH_LINKS = Limit("spark.matchflow.taskGraphLinks", 250_000)

# Micro-batches with more messages than this get row numbers from a distributed sort instead of a single task.
TASK_BATCH_ROWS = Limit("spark.matchflow.taskBatchRows", 100_000)

# Maximum number of concurrent connections for reading or writing a database table.
DATABASE_CONNECTIONS = Limit("spark.matchflow.database.connections", 8)
