import random

import numpy as np
import pytest
import xxhash

from matchflow.llm import queries, simhash
from matchflow.llm.components import connected_components
from matchflow.llm.gray_index import GrayIndex, gray_rank
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    prose,
    stored_rows,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            neighbors = [
                n
                for n in fingerprints
                if n not in components
                and (fingerprints[n] ^ fingerprints[node]).bit_count() <= max_distance
            ]
            components |= dict.fromkeys(neighbors, root)
            queue += neighbors
    return components


def generate_clustered_fingerprints(count: int, seed: int) -> list[int]:
    """Generate fingerprints within Hamming distance 5 of an earlier one, mixed with a few fully random ones."""
    rng, fingerprints = random.Random(seed), [0]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.05
            else rng.choice(fingerprints) ^ flip_mask
        )
    return fingerprints


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("count", [1, 2, 5, 900])
def test_close_pairs_match_brute_force_within_each_bucket(count):
    fingerprints = generate_clustered_fingerprints(count, 1)
    buckets = np.arange(count) % 3 // 2
    batches = GrayIndex(np.array(fingerprints, np.uint64), buckets).close_pairs(3)
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    pairs = (
        (a, b)
        for a in range(count)
        for b in range(a + 1, count)
        if buckets[a] == buckets[b]
    )
    assert actual == [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100, 160), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 540)), (7, 7)]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(501, 540), 999], 500
    )


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(3, 30), (0, 10)])
def test_splitting_oversized_buckets_preserves_components(
    spark, max_distance, bucket_size
):
    fingerprints = dict(
        zip(
            random.Random(3).sample(range(9999), 400),
            generate_clustered_fingerprints(400, 4),
        )
    )
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    linked_df = simhash.link_fingerprints(fingerprints_df, max_distance, bucket_size)
    assert dict(
        linked_df.select("doc_id", "component_id").collect()
    ) == reference_connected_components(fingerprints, max_distance)


def test_handles_edge_case_rows(odd_docs, no_docs):
    groups = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(groups) == len(EDGE_CASE_ROWS)
    assert {row.doc_id: row.fingerprint % 2**64 for row in groups} == {
        n: reference_simhash(t) for n, t in EDGE_CASE_ROWS
    }
    assert {row.doc_id: row.component_id for row in groups} == {
        n: n for n, _ in EDGE_CASE_ROWS
    } | {2: 1, 3: 1}
    assert simhash.drop_near_duplicates(no_docs).isEmpty()


def test_keeps_one_document_per_near_duplicate_group(spark):
    original = prose(30, 3000)
    near_duplicates = [(31, original.upper()), (30, original), (32, original + " more")]
    docs = documents(spark, [*EDGE_CASE_ROWS, *near_duplicates], clashing=True)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        rows
    )
    assert sorted((row.doc_id for row in rows), key=str) == sorted(
        [1, 4, 5, 6, None, -8, 2**62, 30], key=str
    )


def test_keeps_unique_text_that_shares_doc_id_with_duplicate(spark):
    first, middle, last = sorted(prose(seed, 100) for seed in range(3))
    rows = [(1, middle), (2, middle), (2, last), (3, middle), (3, first)]
    deduplicated_rows = (
        simhash.drop_near_duplicates(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, deduplicated_rows)) == [(1, middle), (2, last), (3, first)]


def test_job_matches_brute_force(spark, data_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in stored_rows(data_dir, "documents")
    }
    components = reference_connected_components(fingerprints, 3)
    expected = {
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert (
        set(map(tuple, queries.near_duplicates(spark, data_dir).collect())) == expected
    )
