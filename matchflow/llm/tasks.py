"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import matchflow
from matchflow.storage.workspace import create_work_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024 * 1024
# Sized so that a chunk's working arrays fit in the CPU caches.
_CHUNK_CHARACTERS = 128 * 1024

_prepared_sessions = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers, and cap the Arrow batch size unless the session already sets it."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(matchflow.__file__).parent
    if spark.sparkContext in _prepared_sessions or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    archive_file = create_work_folder(spark, "code") / f"{package_dir.name}-workers.zip"
    archive_file.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_file.path)
    _prepared_sessions.add(spark.sparkContext)


def text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield small chunks of complete texts, in order. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    chunk, num_chars = [], 0
    for raw in texts.cast(pa.large_binary()).to_pylist():
        chunk.append((raw or b"").decode(errors="replace"))
        num_chars += len(chunk[-1])
        if num_chars >= _CHUNK_CHARACTERS:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


def map_texts(
    spark: SparkSession,
    func: Callable[[list[str]], Sequence | pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list of texts and returns one ``return_type`` value per text."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [pa.array(func(chunk), arrow_type) for chunk in text_chunks(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_texts, spark_type)(text)


def map_shards(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    shard_bytes: int,
) -> DataFrame:
    """Apply ``func`` to shards of about ``shard_bytes``, each holding complete groups sorted by the integer ``key``.

    This avoids one Python call per small group. The caller must ensure that no single group is too large.
    """
    prepare_workers(df.sparkSession)

    def process_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, _rebatch_by_group(batches, key, shard_bytes))

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(process_shards, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        if buffer.nbytes >= target_bytes and (
            last_group_start := int(np.searchsorted(keys, keys[-1]))
        ):
            yield buffer.slice(0, last_group_start)
            buffer = buffer.slice(last_group_start)
    if buffer is not None and buffer.num_rows:
        yield buffer
