"""DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

from matchflow.session import default_settings
from matchflow.storage.workspace import materialize_as_parquet

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate ``struct_expr`` once per row and add its fields as top-level columns."""
    temp_col = temp_column_name("result")
    with_struct = df.withColumn(temp_col, struct_expr)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_as_parquet(df)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def content_key() -> Column:
    """Return a key built from ``doc_id`` and a hash of ``text``. Unlike a row number, it is stable on task retry."""
    return concat_ws(":", col("doc_id").cast("string"), sha2("text", 256))


def uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) by hashing ``columns``, so it is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit("uniform"), *columns), 11) / float(2**53)
