"""Tests that writes are atomic and idempotent, and that cleanup never deletes files from other runs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from matchflow.storage.carryover import BatchStateStore
from matchflow.storage.folders import Folder, Snapshot
from matchflow.storage.sinks import AppendTable, Batch, UpsertTable
from matchflow.storage.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_work_folder,
)
from tests.samples import make_dataframe

SCHEMA = "team string, goals int"


def goals(spark, goals_by_team: dict):
    return make_dataframe(
        spark,
        SCHEMA,
        ({"team": team, "goals": count} for team, count in goals_by_team.items()),
    )


def make_note_writer(text: str):
    return lambda staging: (staging / "note").write_text(text)


def test_failed_write_leaves_snapshot_unchanged(folder):
    def write_then_fail(staging: Folder) -> None:
        make_note_writer("half")(staging)
        raise OSError("made-up failure")

    snapshot = Snapshot(folder)
    snapshot.replace(make_note_writer("whole"))
    with pytest.raises(OSError, match="made-up"):
        snapshot.replace(write_then_fail)
    assert (
        folder.names() == ["current"]
        and (snapshot.current / "note").read_text() == "whole"
    )


def test_snapshot_deletes_old_versions_from_current_run_only(folder):
    Snapshot(folder).replace(make_note_writer("earlier run"))
    snapshot = Snapshot(folder)
    for text in ("first", "second", "third"):
        snapshot.replace(make_note_writer(text))
    assert sorted(note.read_text() for note in Path(folder.path).glob("*/note")) == [
        "earlier run",
        "third",
    ]


def test_append_is_idempotent_per_checkpoint_and_batch(spark, folder):
    table = AppendTable(folder / "table", SCHEMA)
    assert table.read().isEmpty()
    for batch in (Batch(100, 0), Batch(100, 0), Batch(200, 0)):
        table.append(goals(spark, {"Home": 1}), batch)
    assert (
        table.batches() == [Batch(100, 0), Batch(200, 0)] and table.read().count() == 2
    )


def test_upserts_match_dict_updates_across_compactions(spark, folder):
    table = UpsertTable(folder / "table", SCHEMA, ["team"], fold_after=2)
    expected = {}
    for version, team in enumerate(
        ["Home", None, "Away", "Home", None, "Guests", "Away"]
    ):
        table.upsert(goals(spark, {team: version, "Always": version}), version)
        table.upsert(goals(spark, {"Stale": version}), version)
        expected |= {team: version, "Always": version}
        assert sorted(table.read().collect(), key=str) == sorted(
            goals(spark, expected).collect(), key=str
        )
        assert dict(table.read(after=version - 1).collect()) == {
            team: version,
            "Always": version,
        }
    assert len(table.folder.names()) <= 4


def test_compacting_small_updates_does_not_rewrite_large_part(spark, folder):
    table = UpsertTable(folder / "table", SCHEMA, ["team"], fold_after=2)
    table.upsert(spark.range(20_000).selectExpr("string(id) AS team", "0 AS goals"))
    (large_part,) = table.folder.names()
    for count in range(1, 5):
        table.upsert(goals(spark, {"7": count}))
    assert any(large_part in file for file in table.read().inputFiles())
    assert table.read().selectExpr("count(*)", "sum(goals)").first() == (20_000, 4)


def test_superseded_parts_from_previous_runs_are_archived(spark, folder):
    for count in range(6):
        table = UpsertTable(folder / "table", SCHEMA, ["team"], fold_after=1)
        table.upsert(goals(spark, {"Home": count}))
    assert table.read().collect() == [("Home", 5)]
    assert (
        len(table.folder.names()) == 3
        and len((table.folder / "_replaced-parts").names()) == 8
    )


def test_state_store_is_write_once_and_prunes_only_its_own_entries(folder):
    BatchStateStore(folder).leave(0, {"run": "earlier"})
    state_store = BatchStateStore(folder)
    for batch_id in range(5):
        state_store.leave(batch_id, {"run": "this"})
    assert folder.names() == ["0", "3", "4"] and state_store.last_number() == 4
    assert state_store.note(0) == {"run": "earlier"} and state_store.note(-1) == {}


def test_work_files_are_written_to_shared_folder(spark):
    work_folder = create_work_folder(spark, "trial")
    materialized_df = materialize(spark.range(5))
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    workspace_dir = Path(urlparse(work_folder.path).path).parent
    assert workspace_dir.is_relative_to(urlparse(shared_dir).path)
    assert list(workspace_dir.glob("rdd-*/part-*")) and materialized_df.count() == 5


def test_create_work_folder_raises_on_cluster_without_shared_folder():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_work_folder(SimpleNamespace(sparkContext=sc, conf={}), "trial")
