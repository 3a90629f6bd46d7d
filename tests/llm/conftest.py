import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
