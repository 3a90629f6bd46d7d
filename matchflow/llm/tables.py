"""Readers for the Parquet tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.storage.folders import Folder

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if a plain scan would leave at least half the cores idle.

    Processing a text costs far more than shuffling it. A table with many files or row groups is never shuffled here.
    """
    docs = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    estimated_row_groups = (
        Folder(spark, folder) / "documents.parquet"
    ).size() / _ROW_GROUP_BYTES
    if (
        2 * estimated_row_groups <= parallelism
        and 2 * len(docs.inputFiles()) <= parallelism
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs
