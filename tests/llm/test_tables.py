import pytest
from pyspark.sql.functions import spark_partition_id

from matchflow.llm.tables import read_documents
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (8, False)])
def test_repartitions_only_when_corpus_has_few_files(
    spark, tmp_path, files, is_shuffled
):
    rows = [*EDGE_CASE_ROWS, *((n, prose(n, 5)) for n in range(100, 200))]
    documents(spark, rows).repartition(files).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs = read_documents(spark, str(tmp_path))
    actual = docs.select("doc_id", "text", spark_partition_id().alias("task")).collect()
    assert sorted((row[:2] for row in actual), key=repr) == sorted(rows, key=repr)
    assert len({row.task for row in actual}) > 2
    assert (
        "Exchange" in docs._jdf.queryExecution().executedPlan().toString()
    ) == is_shuffled
