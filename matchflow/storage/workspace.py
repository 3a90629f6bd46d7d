"""Scratch space shared by all executors, under the folder configured in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchflow.storage.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> Folder:
    """Return the application's checkpoint folder. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = f"file://{tempfile.mkdtemp(prefix='matchflow-')}"
            Folder(spark, checkpoint_dir).discard_at_exit()
        sc.setCheckpointDir(checkpoint_dir)
    return Folder(spark, sc.getCheckpointDir())


def create_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = (_get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}").create()
    folder.discard_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, truncating its lineage. The result survives executor loss."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that readers of wide rows benefit from column pruning."""
    folder = create_work_folder(rows.sparkSession, "table") / "rows"
    folder.write_parquet(rows)
    return folder.read_parquet(rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
