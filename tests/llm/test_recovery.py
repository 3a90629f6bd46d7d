"""Every job must recover from executor loss, which removes the executor's shuffle files and cached blocks."""

import pytest

import corpus_pipeline
from matchflow.llm.__main__ import JOBS


def evict_persisted_blocks(spark) -> None:
    context = spark.sparkContext._jsc
    context.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for rdd in context.getPersistentRDDs().values():
        context.sc().env().blockManager().master().removeRdd(rdd.id(), True)


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=[*JOBS, "pipeline"]
)
def test_job_recomputes_same_rows_after_executor_loss(spark, data_dir, job):
    result = job(spark, data_dir)
    before = sorted(result.collect())
    evict_persisted_blocks(spark)
    assert before and sorted(result.collect()) == before


def test_eviction_forces_recomputation(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        yield from batches

    shuffled_df = (
        spark.range(4, numPartitions=1)
        .mapInArrow(count_calls, "id long")
        .repartition(2, "id")
    )
    shuffled_df.collect()
    shuffled_df.collect()
    assert call_count.value == 1
    evict_persisted_blocks(spark)
    shuffled_df.collect()
    assert call_count.value == 2
