import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from matchflow.llm import queries
from matchflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    uses_python_execution,
    stored_rows,
)


def get_shard_sizes(rows: list) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return [sum(row.size for row in shards[shard_id]) for shard_id in sorted(shards)]


def test_splits_only_large_duplicate_groups_across_shards(spark):
    rng = random.Random(1)
    texts = [f"{n} {'x' * int(rng.expovariate(0.01))}" for n in range(2000)]
    rows = list(
        enumerate([*texts, *texts[:500], *["copy " * 30] * 1500, *[None] * 1000])
    )
    sharded_rows = assign_shards(documents(spark, rows), 5).collect()
    sizes = get_shard_sizes(sharded_rows)
    assert len(sharded_rows) == len(rows) and sizes == pytest.approx(
        [sum(sizes) / 5] * 5, rel=0.02
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert {text for text, count in shards_per_text.items() if count > 1} == {
        "copy " * 30
    }

    rng.shuffle(rows)
    assert set(
        assign_shards(documents(spark, rows).repartition(7), 5).collect()
    ) == set(sharded_rows)


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    sharded_rows = assign_shards(odd_docs, 8).collect()
    assert preserves_conflicting_columns(sharded_rows) and all(
        0 <= row.shard < 8 for row in sharded_rows
    )
    assert sum(get_shard_sizes(sharded_rows)) == sum(
        len((text or "").encode()) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert get_shard_sizes(
        assign_shards(documents(spark, [(1, "same")] * 50), 3).collect()
    ) == [250]
    assert assign_shards(no_docs, 8).isEmpty()


def test_job_balances_shard_sizes_without_python_udfs(spark, large_data_dir):
    report_df = queries.balanced_shards(spark, large_data_dir)
    sharded_rows = report_df.collect()
    sizes = get_shard_sizes(sharded_rows)
    assert sizes == pytest.approx(
        [sum(sizes) / 8] * 8, rel=0.05
    ) and not uses_python_execution(report_df)
    encoded = {
        row["doc_id"]: row["text"].encode()
        for row in stored_rows(large_data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in encoded.items()
    ]
    assert sorted(row[:4] for row in sharded_rows) == sorted(expected)


def test_written_shards_contain_all_rows_sorted_by_slot(spark, odd_docs, tmp_path):
    sharded_df = assign_shards(odd_docs, 3)
    path = tmp_path / "shards"
    write_shards(sharded_df, str(path))
    columns = ["shard", "slot", "doc_id", "text"]
    assert sorted(spark.read.parquet(str(path)).select(columns).collect()) == sorted(
        sharded_df.select(columns).collect()
    )
    slots_by_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in path.glob("shard=*/*.parquet")
    ]
    assert slots_by_file and all(slots == sorted(slots) for slots in slots_by_file)
