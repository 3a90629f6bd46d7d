"""End-to-end tests of the CLI commands, following the workflow in the README."""

from pathlib import Path

import pytest

from matchflow import cli
from matchflow.plans.streams import CONTINUED_HISTORY_SQL, STREAM_ANOMALY_ALERTS_SQL
from matchflow.plans.teams import TEAM_DASHBOARD_SQL
from matchflow.streaming.monitoring import AnomalyAlerts
from tests.compare import assert_columns_match_sql


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its captured output."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    tables = {
        "catalog": "match_catalog",
        "feed": "feed_files",
        "history": "match_events",
        "topic": "topic_messages",
    }
    paths = {name: f"{awkward_dir}/{table}.parquet" for name, table in tables.items()}

    def run_command(line: str, status: int = 0) -> str:
        assert (
            cli.main(
                [
                    arg.format(data=awkward_dir, out=tmp_path, **paths)
                    for arg in line.split()
                ]
            )
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_train_match_model_and_predict(run):
    predict = "predict --catalog {catalog} --models {out}/models"
    assert "train one" in run(f"{predict} --history {{history}}", status=1)
    assert "home_xg" in run(
        "train-match --history {history} --catalog {catalog} --models {out}/models"
    )
    assert "Draw" in run(f"{predict} --history {{history}}")
    assert "Draw" in run("predict --models {out}/models --history {history}")
    assert "version 1, trained at" in run("describe-model --models {out}/models")
    run("backfill --history {history} --catalog {catalog} --output {out}/windows")
    run(
        "backfill --history {history} --catalog {catalog} --output {out}/windows --since 2025-06-05"
    )
    assert "Draw" in run(f"{predict} --windows {{out}}/windows")


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("compact --history {history} --output {out}", "current/events/*.parquet"),
        (
            "validate --history {history} --output {out}",
            "current/verdict=valid/*.parquet",
        ),
        (
            "partition --history {history} --output {out}",
            "current/write_date=2025-06-02/*.parquet",
        ),
        (
            "merge --history {history} --source {topic} --output {out}",
            "events/*/*.parquet",
        ),
        (
            "export-csv --history {history} --output {out} --single-file",
            "current/*.csv",
        ),
        ("import-feed --feed {feed} --output {out}", "current/part=events/*.parquet"),
        (
            "forward --feed {feed} --to {out}/topic --report {out}/report",
            "topic/*/*.parquet",
        ),
        ("replay --history {history} --to {out}", "*/*.parquet"),
        (
            "train-team --history {history} --catalog {catalog} --models {out}",
            "000001/metadata.json",
        ),
        (
            "process --source {topic} --history {out}/h --output {out}/o --checkpoint {out}/c --max-rate 20",
            "h/*-0000000001/*.parquet",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_output(run, tmp_path, line, written):
    run(line)
    assert list(tmp_path.glob(written))


def test_stream_finish_flushes_open_windows(run, folder, awkward_dir):
    run(
        "stream --job alerts --source {topic} --output {out}/alerts --checkpoint {out}/checkpoint --finish"
    )
    alerts = AnomalyAlerts(folder / "alerts", folder / "checkpoint").read()
    assert_columns_match_sql(alerts, awkward_dir, STREAM_ANOMALY_ALERTS_SQL)


def test_runs_job_by_name(run, spark, tmp_path, awkward_dir):
    assert "team_dashboard" in run("jobs")
    run("run --name team_dashboard --data {data} --output {out}/result")
    assert_columns_match_sql(
        spark.read.parquet(str(Path(tmp_path, "result"))),
        awkward_dir,
        TEAM_DASHBOARD_SQL,
    )


def test_invalid_arguments_print_error_messages(run):
    assert "no job named" in run("run --name nothing --data {data}", status=1)
    assert "does not exist" in run(
        "compact --history {out}/nowhere --output {out}", status=1
    )
    stream = (
        "stream --job scoreboard --source {topic} --output {out}/o --checkpoint {out}/c"
    )
    assert "needs --catalog" in run(stream, status=1)
