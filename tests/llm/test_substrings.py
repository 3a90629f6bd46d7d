import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.llm import queries
from matchflow.llm.arrays import lengths_to_offsets
from matchflow.llm.fm_index import FMIndex
from matchflow.llm.substrings import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    prose,
    run_duckdb_query,
    stored_rows,
)


def brute_force_deduplicate(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, words in sorted(
        (row for row in tokenized if row[0] is not None), reverse=True
    ):
        first_seen |= {
            b" ".join(words[n : n + window]): doc_id
            for n in range(len(words) - window + 1)
        }
    results = []
    for doc_id, words in tokenized:
        removed = set()
        for n in range(len(words) - window + 1) if doc_id is not None else ():
            if first_seen[b" ".join(words[n : n + window])] < doc_id:
                removed.update(range(n, n + window))
        kept_text = b" ".join(word for n, word in enumerate(words) if n not in removed)
        results.append((doc_id, len(words), len(removed), kept_text.decode()))
    return sorted(results, key=repr)


def collect_cleaned_rows(cleaned_df) -> list[tuple]:
    return sorted(
        map(
            tuple,
            cleaned_df.select("doc_id", "n_words", "n_removed", "kept_text").collect(),
        ),
        key=repr,
    )


passages = st.lists(
    st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=12), st.integers(0, 4)),
    min_size=1,
)


@settings(deadline=None)
@given(passages, passages)
def test_matching_statistics_match_brute_force(indexed, patterns):
    indexed = [*indexed, ([3], 4)]

    def to_flat_arrays(items):
        sequences, doc_ids = zip(*items)
        return (
            np.concatenate(sequences),
            lengths_to_offsets(list(map(len, sequences))),
            np.array(doc_ids),
        )

    def longest_match_length(suffix, query_doc_id):
        earlier = [
            bytes(passage) for passage, doc_id in indexed if doc_id < query_doc_id
        ]
        return max(
            n
            for n in range(len(suffix) + 1)
            if n == 0 or any(bytes(suffix[:n]) in text for text in earlier)
        )

    expected = [
        longest_match_length(pattern[n:], doc_id)
        for pattern, doc_id in patterns
        for n in range(len(pattern))
    ]
    assert (
        FMIndex(*to_flat_arrays(indexed))
        .matching_statistics(*to_flat_arrays(patterns))
        .tolist()
        == expected
    )


def test_removes_shared_passage_of_50_words_but_not_49(spark):
    fifty, forty_nine = prose(1, 50), prose(2, 49)
    rows = [
        (9, f"first {fifty.replace(' ', chr(10))} middle {forty_nine} last"),
        (3, f"{forty_nine} and {fifty}"),
        (1, f"{prose(3, 60)} {prose(3, 60)}"),
    ]
    cleaned = {
        row.doc_id: row for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert [tuple(interval) for interval in cleaned[9].removed] == [(1, 51)]
    assert cleaned[9].kept_text == f"first middle {forty_nine} last"
    assert cleaned[3].n_removed == cleaned[1].n_removed == 0


@pytest.mark.parametrize(
    ("window", "vocabulary", "crowd"),
    [(1, 300, 2), (6, 3, 2), (9, 2, 1000), (12, 50, 3)],
)
def test_finds_all_repeats_with_salting_and_small_shards(
    spark, window, vocabulary, crowd
):
    rng = random.Random(window)
    common = [prose(seed, rng.randint(3, 30), vocabulary) for seed in range(6)] + [
        "same " * 150
    ]

    def make_text(seed: int) -> str:
        return " ".join(
            rng.choice([*common, prose(seed + n, 15, vocabulary)])
            for n in range(rng.randint(0, 4))
        )

    rows = [(rng.randrange(-50, 90), make_text(100 * n)) for n in range(120)]
    cleaned_df = remove_repeats(
        documents(spark, rows), window, crowd=crowd, shard_bytes=2000
    )
    assert collect_cleaned_rows(cleaned_df) == brute_force_deduplicate(rows, window)


@pytest.mark.parametrize(
    "refrain", ["tick ", "tick tock ", "one two three four five six seven "]
)
def test_frequent_window_in_few_documents_is_kept_only_in_first(spark, refrain):
    rows = [
        (n, f"{prose(n, 5)} {refrain * (12 + 40 * n)}{prose(n + 50, 5)}")
        for n in range(8)
    ]
    cleaned = collect_cleaned_rows(
        remove_repeats(documents(spark, rows), 10, crowd=2, shard_bytes=1)
    )
    assert cleaned == brute_force_deduplicate(rows, 10)
    assert [n_removed > 0 for _, _, n_removed, _ in cleaned] == [False] + [True] * 7


def test_handles_edge_case_rows(spark, no_docs):
    rows = [
        *EDGE_CASE_ROWS,
        (20, prose(8, 40_000)),
        (21, prose(7, 80)),
        (None, prose(6, 80)),
    ]
    cleaned_df = remove_repeats(documents(spark, rows, clashing=True))
    assert collect_cleaned_rows(cleaned_df) == brute_force_deduplicate(rows, 50)
    assert preserves_conflicting_columns(cleaned_df.collect())
    assert remove_repeats(no_docs).isEmpty()


def test_job_matches_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored_rows(data_dir, "documents")]
    expected = {
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in brute_force_deduplicate(rows, 50)
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, data_dir).collect()))
        == expected
    )
    assert (
        set(run_duckdb_query(data_dir, "documents", queries.REPEATED_PASSAGES_SQL))
        == expected
    )
