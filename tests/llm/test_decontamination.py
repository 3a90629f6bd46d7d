import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.llm import queries
from matchflow.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_contamination,
    mark_contamination,
)
from matchflow.llm.tiling import greedy_tiles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    prose,
    stored_rows,
)

BENCHMARK_WORDS = prose(100, 40).split()


def brute_force_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(p: int, t: int) -> int:
        pairs = list(zip(pattern[p:], text[t:]))
        return next(
            (
                n
                for n, (left, right) in enumerate(pairs)
                if left is None or left != right
            ),
            len(pairs),
        )

    while True:
        matches = [
            (-match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        ]
        neg_length, p, t = min(matches, default=(0, 0, 0))
        if -neg_length < min_length:
            return tiles
        tiles.append((p, t, -neg_length))
        pattern[p : p - neg_length] = text[t : t - neg_length] = [None] * -neg_length


def benchmark(spark, *items: tuple):
    return spark.createDataFrame(items, "item_id long, text string")


token_sequences = st.lists(st.integers(1, 3), max_size=25)


@settings(max_examples=300, deadline=None)
@given(token_sequences, token_sequences, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    tiles = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert tiles == brute_force_tiles(pattern, text, min_length)


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(block_bytes=300)])
def test_detects_reordered_and_edited_items_but_not_fragments(spark, tiling):
    quarters = [
        " ".join(BENCHMARK_WORDS[start : start + 10]) for start in range(0, 40, 10)
    ]
    texts = {
        1: f"{prose(1, 3000)} {', '.join(BENCHMARK_WORDS).upper()}!",
        2: f" {prose(2, 30)} ".join(reversed(quarters)),
        3: " ".join(
            "other" if n % 10 == 9 else word for n, word in enumerate(BENCHMARK_WORDS)
        ),
        4: f"{quarters[0]} stop {quarters[2]}",
        5: f"{quarters[0]} stop " * 6,
        6: " ".join(reversed(BENCHMARK_WORDS)),
    }
    docs = documents(spark, texts.items())
    items = benchmark(spark, (7, " ".join(BENCHMARK_WORDS)), (8, prose(101, 50)))
    matches = {
        row.doc_id: row for row in find_contamination(docs, items, tiling).collect()
    }
    assert sorted(row[:3] for row in matches.values()) == [
        (1, 7, 1),
        (2, 7, 1),
        (3, 7, 0.9),
        (4, 7, 0.5),
    ]
    assert [texts[2][start:end] for start, end in matches[2].tiles] == quarters[::-1]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, items, tiling).collect()
    ) == [5, 6]


def test_common_phrase_does_not_match_short_item(spark):
    items = benchmark(spark, (1, "What is the capital of Ruritania?"))
    docs = documents(
        spark,
        [
            (1, "Ask what is the capital of the firm."),
            (2, "Q: what is the capital of Ruritania"),
        ],
    )
    assert [row.doc_id for row in find_contamination(docs, items).collect()] == [2]
    assert find_contamination(docs, items, TilingConfig(min_tokens=4)).count() == 2


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    items = benchmark(
        spark,
        (1, None),
        (2, ""),
        (3, "word"),
        (4, prose(6, 20)),
        (4, prose(6, 20)),
        (None, prose(7, 9)),
    )
    matches = find_contamination(odd_docs, items).collect()
    assert sorted(((row.doc_id, row.item_id) for row in matches), key=str) == [
        (6, 4),
        (6, 4),
        (None, None),
    ]
    clean_rows = drop_contaminated(odd_docs, items).collect()
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 3 and preserves_conflicting_columns(
        clean_rows
    )
    assert find_contamination(no_docs, items).isEmpty()
    assert drop_contaminated(odd_docs, benchmark(spark)).count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(block_bytes=100)])
def test_marks_rows_with_null_or_duplicate_ids_independently(spark, tiling):
    expected_by_text = {
        f"{prose(2, 20)} {prose(1, 20)}": [1, 2],
        prose(2, 20): [2],
        "clean": [],
        None: [],
    }
    rows = [(doc_id, text) for doc_id in (1, 1, None) for text in expected_by_text]
    items = benchmark(spark, (2, prose(2, 20)), (1, prose(1, 20)))
    marked = mark_contamination(
        documents(spark, rows, clashing=True), items, tiling
    ).collect()
    assert len(marked) == len(rows) and preserves_conflicting_columns(marked)
    assert all(
        [item.item_id for item in row.benchmark_items] == expected_by_text[row.text]
        for row in marked
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    def normalize_text(text: str) -> str:
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = [normalize_text(row["text"]) for row in stored_rows(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in stored_rows(data_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    report = queries.benchmark_contamination(spark, data_dir)
    assert (
        any(expected.values())
        and dict(report.select("doc_id", "contaminated").collect()) == expected
    )
