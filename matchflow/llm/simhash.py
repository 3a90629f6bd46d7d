"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance ``d`` agree on at least one of any
``d + 1`` disjoint bit masks, so each is replicated to that many buckets. Oversized buckets are split recursively in the
same way. Each task searches its buckets with a :class:`GrayIndex` and emits only a spanning forest of the edges found.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)

from matchflow.llm.arrays import count_bits, lengths_to_offsets, offsets_to_segment_ids
from matchflow.llm.components import connected_components
from matchflow.llm.frames import materialize, temp_column_name
from matchflow.llm.gray_index import GrayIndex
from matchflow.llm.tasks import map_shards, map_texts

_SEED = 42
_BUCKET_SIZE = 20_000
_SHARD_BYTES = 2 * 1024 * 1024


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = _BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A fingerprint bit is set if it is set in more
    than half of the shingles' XXH64 hashes; a text shorter than one shingle counts as a single shingle. Fingerprints
    within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the connected
    component. Buckets with more than ``bucket_size`` fingerprints are split without losing any matches.

    Null, empty and blank texts have fingerprint zero and therefore form one group. Long texts are not truncated.
    Duplicate rows are preserved. A row with a null id adds no edges: it gets the component of an identical fingerprint,
    or null if there is none. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = docs.select("doc_id", _fingerprint_column(docs, shingle_words))
    return link_fingerprints(fingerprints_df, max_distance, bucket_size)


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``; see :func:`near_duplicate_groups`."""
    if not 0 <= max_distance < 16:
        raise ValueError("the distance is 0 to 15 bits")
    fingerprints_df = materialize(fingerprints_df)
    min_doc_id = F.min("doc_id").cast("long").alias("node")
    distinct_df = materialize(
        fingerprints_df.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(min_doc_id)
    )
    # A bucket with more than 2^d distinct fingerprints has more than d varying bits, so splitting always shrinks it.
    buckets = _assign_buckets(
        distinct_df, max_distance + 1, max(bucket_size, 2**max_distance)
    )
    edges = map_shards(
        buckets,
        "bucket",
        partial(_find_spanning_edges, max_distance),
        "a long, b long",
        _SHARD_BYTES,
    )
    components = distinct_df.join(connected_components(edges), "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return fingerprints_df.join(components, "fingerprint", "left").select(
        *fingerprints_df.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, with all its columns.

    At most one row is kept per id: among those that are not near-duplicates of a smaller id, the one with the lowest
    text hash. Rows with a null id cannot be distinguished and are all kept.
    """
    version_col = temp_column_name("version")
    versioned_df = docs.withColumn(version_col, xxhash64("text"))
    join_keys = ["doc_id", version_col]
    fingerprints_df = versioned_df.select(
        *join_keys, _fingerprint_column(docs, shingle_words)
    )
    groups = link_fingerprints(fingerprints_df, max_distance, _BUCKET_SIZE)
    canonical_df = (
        groups.filter("doc_id = component_id")
        .groupBy("doc_id")
        .agg(F.min(version_col).alias(version_col))
    )
    deduplicated_df = versioned_df.join(
        canonical_df, join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return docs.filter("doc_id IS NULL").unionByName(deduplicated_df.drop(version_col))


def _fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "long"
    ).alias("fingerprint")


def fingerprints(texts: list[str], shingle_words: int) -> np.ndarray:
    """Return the SimHash of each text as a signed 64-bit integer."""
    hashes = [
        _shingle_hashes(text.encode().lower().split(), shingle_words) for text in texts
    ]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    hash_bytes = np.concatenate(hashes).view(np.uint8).reshape(-1, 8)
    bit_counts = count_bits(
        hash_bytes,
        offsets_to_segment_ids(lengths_to_offsets(shingle_counts)),
        len(texts),
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(length, len(words)))))
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")


def _assign_buckets(
    distinct_df: DataFrame, num_masks: int, bucket_size: int
) -> DataFrame:
    """Replicate fingerprints into bounded buckets so that any pair under ``num_masks`` bits apart shares a bucket."""
    completed_dfs = []
    masks = array(
        *(
            lit(_strided_bit_mask(num_masks, mask_index)).cast("long")
            for mask_index in range(num_masks)
        )
    )
    pending_df = distinct_df.select(
        "fingerprint", "node", lit(0).alias("bucket"), masks.alias("masks")
    )
    while True:
        bucketed_df = pending_df.withColumn("mask", explode("masks")).select(
            "fingerprint",
            "node",
            xxhash64("bucket", "mask", expr("fingerprint & mask")).alias("bucket"),
        )
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = bucketed_df.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("open_bits")
        )
        oversized_df = materialize(
            bucket_stats.filter(col("size") > bucket_size).select(
                "bucket", _partition_varying_bits(num_masks)
            )
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, completed_dfs, bucketed_df)
        flagged_df = materialize(bucketed_df.join(oversized_df, "bucket", "left"))
        completed_dfs.append(
            flagged_df.filter("masks IS NULL").select(*bucketed_df.columns)
        )
        pending_df = flagged_df.filter("masks IS NOT NULL")


def _strided_bit_mask(stride: int, first_bit: int) -> int:
    return int(
        np.uint64(sum(1 << bit for bit in range(first_bit, 64, stride))).view(np.int64)
    )


def _partition_varying_bits(num_masks: int) -> Column:
    """Distribute the bits that vary within a bucket round-robin across ``num_masks`` masks."""
    bits = expr(
        "filter(transform(sequence(0, 63), n -> shiftleft(1L, n)), bit -> (bit & open_bits) != 0)"
    )

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(bits, lambda _, index: index % num_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(num_masks))).alias("masks")


def _find_spanning_edges(max_distance: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return a spanning forest of the shard's near-duplicate components, with at most one edge per row."""
    index = GrayIndex(
        shard["fingerprint"].to_numpy().view(np.uint64), shard["bucket"].to_numpy()
    )
    nodes, node_indices = np.unique(shard["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in index.close_pairs(max_distance):
        left = node_indices[left]
        right = node_indices[right]
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})
