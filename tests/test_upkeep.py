"""Test that cleaning and exporting the event history loses no rows and is safe to rerun."""

from itertools import product
from pathlib import Path

import pytest

from matchflow.operators.inspection import profile_columns
from matchflow.operators.quality import audit_completeness
from matchflow.plans.windows import BACKFILL_WINDOW_TABLES_SQL
from matchflow.schema import HISTORY
from matchflow.session import default_settings
from matchflow.settings import DATABASE_CONNECTIONS
from matchflow.sources.csv_export import CsvExport
from matchflow.sources.database import (
    URL_SETTING,
    DatabaseTable,
    get_configured_table,
    create_embedded_database,
)
from matchflow.sources.tables import Tables
from matchflow.streaming.window_tables import WindowTables
from tests.compare import assert_same_rows, run_sql
from tests.samples import catalog, make_match, history


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


def test_completeness_audit_counts_indexes_across_bitmask_boundaries(spark):
    indexes = [1, 63, 63, 64, 127, 128, 2**31 - 1, 0, None]
    events = history(spark, *({"match_id": 1, "index": index} for index in indexes))
    assert audit_completeness(events, catalog(spark, make_match(1))).collect() == [
        (1, 9, 2**31 - 1, 2**31 - 7, 1, "gaps")
    ]


def test_window_update_rewrites_only_matches_with_new_events(
    tables, awkward_dir, folder
):
    window_tables = WindowTables(folder)
    new_events = tables.events.filter("arrival_no > 1190")
    window_tables.build(tables.events.filter("arrival_no <= 1190"), tables.catalog)
    for _ in range(2):
        window_tables.update(tables.events, tables.catalog, new_events)
        assert_same_rows(
            window_tables.read(), run_sql(awkward_dir, BACKFILL_WINDOW_TABLES_SQL)
        )
    rewritten_match_ids = {
        row.match_id for row in window_tables.possession.read(after=0).collect()
    }
    assert rewritten_match_ids and rewritten_match_ids <= {
        row.match_id for row in new_events.collect()
    }


def test_csv_export_overwrites_previous_export_with_header_in_every_file(
    spark, tables, folder
):
    def read_headers() -> list[str]:
        return [
            file.read_text().partition("\n")[0]
            for file in Path(folder.path, "current").glob("*.csv")
        ]

    CsvExport(folder).write(tables.events)
    assert len(read_headers()) > 1 and set(read_headers()) == {",".join(HISTORY.names)}

    special_chars = [
        "",
        "N",
        " ",
        ",",
        '"',
        "\\",
        "\r",
        "\n",
        "\t",
        "#",
        "\0",
        "\N{BOM}",
        "\N{LINE SEPARATOR}",
        "𝔘",
    ]
    names = [
        None,
        *sorted({"".join(chars) for chars in product(special_chars, repeat=3)}),
    ]
    edge_case_df = history(
        spark,
        *(
            {"player": name, "goalkeeper_type": name, "duration": 1e-320}
            for name in names
        )
    )
    CsvExport(folder).write(edge_case_df, single_file=True)
    assert len(read_headers()) == 1
    assert_same_rows(CsvExport(folder).read(HISTORY), edge_case_df)


def test_database_append_preserves_existing_rows(spark, tables):
    with default_settings(spark, {URL_SETTING: create_embedded_database(spark)}):
        get_configured_table(spark, "events").append(
            tables.events.filter("batch_id < 3")
        )
        table = get_configured_table(spark, "events")
    table.append(tables.events.filter("batch_id >= 3"))
    with default_settings(spark, {DATABASE_CONNECTIONS.key: "3"}):
        stored_df = table.read(split_by="arrival_no")
    assert_same_rows(stored_df, tables.events)
    assert stored_df.rdd.getNumPartitions() == 3


def test_database_load_is_retried_when_task_rerun_duplicates_rows(
    spark, monkeypatch, caplog
):
    original_write = DatabaseTable._write
    write_counts = [2]

    def duplicate_first_append(table: DatabaseTable, df, mode: str) -> None:
        for _ in range(write_counts.pop() if mode == "append" and write_counts else 1):
            original_write(table, df, mode)

    monkeypatch.setattr(DatabaseTable, "_write", duplicate_first_append)
    table = DatabaseTable(spark, create_embedded_database(spark), "numbers")
    table.append(spark.range(3))
    assert sorted(row.id for row in table.read(split_by="id").collect()) == [0, 1, 2]
    assert "received 6 rows instead of 3" in caplog.text
