from matchflow.llm import __main__ as command_line
from tests.llm.corpora import documents, prose


def test_runs_job_by_name_and_writes_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    documents(spark, [(1, prose(1, 20)), (2, prose(1, 20))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command_line.main(
        [
            "near_duplicates",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert [
        row.component_id
        for row in spark.read.parquet(str(tmp_path / "report")).collect()
    ] == [1, 1]
    assert len(command_line.JOBS) == 10
