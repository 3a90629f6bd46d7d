"""The optimizer may duplicate a Python UDF call for each reference to its result, multiplying a job's cost."""

import re

import pytest

import corpus_pipeline
from matchflow.llm import queries
from matchflow.llm.tables import read_documents

JOBS = (
    queries.personal_data,
    queries.secret_scan,
    queries.document_languages,
    queries.token_round_trip,
    queries.benchmark_contamination,
    queries.repeated_passages,
)


def assert_no_duplicate_udf_calls(df) -> None:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    calls = [
        call
        for line in plan.splitlines()
        if "EvalPython" in line
        for call in re.findall(r"\)#(\d+)", line)
    ]
    assert calls and len(calls) == len(set(calls)), plan


@pytest.mark.parametrize("job", JOBS)
def test_job_has_no_duplicate_udf_calls(spark, data_dir, job):
    assert_no_duplicate_udf_calls(job(spark, data_dir))


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.redact_secrets, corpus_pipeline.encode_tokens]
)
def test_stage_has_no_duplicate_udf_calls(spark, data_dir, stage):
    assert_no_duplicate_udf_calls(
        stage(spark, read_documents(spark, data_dir), data_dir)
    )
