"""Builders for small test corpora, and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that the operators use for intermediate columns, plus one containing a dot.
CONFLICTING_COLUMNS = (
    "key",
    "version",
    "start",
    "anchor",
    "bucket",
    "node",
    "range",
    "words",
    "result",
    "tokens",
    "a.b",
)


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic pseudo-random text that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "w" + format(rng.randrange(vocabulary), "o").translate(_DIGITS_TO_LETTERS)
        for _ in range(num_words)
    )


_DIGITS_TO_LETTERS = str.maketrans("01234567", "aeiounrt")

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "word"),
    (5, "naïve Ünïcödé 😀 日本語 text \x00 İ ß\r\nend"),
    (6, prose(6, 80)),
    (6, prose(6, 80)),
    (None, prose(7, 80)),
    (-8, prose(8, 40_000)),
    (2**62, "x" * 70_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples.

    If ``clashing`` is set, add ``CONFLICTING_COLUMNS``, each filled with its own name.
    """
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).fetchall()


def uses_python_execution(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD"))
