"""Benchmark contamination detection using greedy string tiling, which also matches items with reordered passages.

Each task joins its documents' token n-grams to the benchmark's *seeds*: its n-grams of the minimum tile length.
A document-item pair is tiled only if its shared seeds could meet the coverage thresholds. Matching never shuffles the
corpus: the benchmark is measured and broadcast, in multiple blocks if it is large.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    inline_outer,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from matchflow.llm.arrays import (
    CodePointBatch,
    RollingHash,
    character_table,
    find_in_sorted,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
)
from matchflow.llm.frames import content_key, materialize, temp_column_name
from matchflow.llm.tasks import map_texts
from matchflow.llm.tiling import greedy_tiles
from matchflow.operators.messages import evaluate_once

_MATCHES = "array<struct<item_id: long, coverage: double, tiles: array<struct<start: long, end: long>>>>"
_FILTER_SLOTS_PER_SEED = 8


@dataclass(frozen=True)
class TilingConfig:
    """A document matches an item if tiles of at least ``min_tile`` tokens cover ``min_coverage`` of the item's tokens.

    The tiles must also cover ``min_tokens`` tokens, or all of a shorter item, because half of a short question is often
    just a common phrase. Benchmark text is broadcast in blocks of about ``block_bytes``, and the corpus is scanned once
    per block.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 8
    block_bytes: int = 8 * 1024 * 1024

    def __post_init__(self):
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a tile has at least one token, and coverage lies above 0 and at most at 1"
            )

    def is_enough(
        self, covered: int | np.ndarray, item_length: int | np.ndarray
    ) -> bool | np.ndarray:
        return (covered / item_length >= self.min_coverage) & (
            covered >= np.minimum(item_length, self.min_tokens)
        )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    name: str = "benchmark_items",
) -> DataFrame:
    """Add a column ``name`` listing the ``benchmark`` items (``item_id``, ``text``) found in each text, sorted by id.

    Each match has an ``item_id``, ``coverage`` and ``tiles``, the matched document spans in code points. Tokens are
    case-insensitive alphanumeric runs. Null or empty texts on either side never match, nor do items shorter than a
    tile. Texts are scanned in full. Every row is preserved and matched on its own text, even if its id is null or
    duplicated. Benchmark items are deduplicated. An empty benchmark yields empty arrays; empty ``docs`` yields no rows.
    """
    blocks = _partition_benchmark(benchmark, config)
    if len(blocks) == 1:
        return docs.withColumn(
            name,
            sort_array(_matches_column(docs, _broadcast_seed_index(blocks[0], config))),
        )
    key_col = temp_column_name("key")
    items_col = temp_column_name("items")
    matches = reduce(
        DataFrame.union, (_scan_with_block(docs, block, config) for block in blocks)
    )
    items_by_key = (
        matches.groupBy("key")
        .agg(sort_array(flatten(collect_set("items"))))
        .toDF(key_col, items_col)
    )
    marked = docs.withColumn(key_col, content_key()).join(items_by_key, key_col, "left")
    return marked.withColumn(name, coalesce(items_col, array())).drop(
        key_col, items_col
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row of ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` per :func:`mark_contamination` match.

    Null ids are preserved, and duplicate documents are reported once per occurrence. Other columns are ignored. The
    result is empty if either input is empty.
    """
    marked = mark_contamination(docs.select("doc_id", "text"), benchmark, config)
    return marked.select("doc_id", inline_outer("benchmark_items")).filter(
        "coverage IS NOT NULL"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop rows whose text has a :func:`mark_contamination` match, regardless of id. Other rows are unchanged."""
    items_col = temp_column_name("items")
    return (
        mark_contamination(docs, benchmark, config, items_col)
        .filter(size(items_col) == 0)
        .drop(items_col)
    )


def _scan_with_block(
    docs: DataFrame, block: DataFrame, config: TilingConfig
) -> DataFrame:
    """Materialize the ``key`` and ``items`` of documents matching ``block``, then destroy its broadcast index."""
    index = _broadcast_seed_index(block, config)
    scanned = docs.select(
        "doc_id", "text", evaluate_once(_matches_column(docs, index)).alias("items")
    )
    matches = materialize(
        scanned.filter("size(items) > 0").select(content_key().alias("key"), "items")
    )
    index.destroy()
    return matches


def _partition_benchmark(benchmark: DataFrame, config: TilingConfig) -> list[DataFrame]:
    items = benchmark.filter("text != ''").select(col("item_id").cast("long"), "text")
    total_bytes = items.select(F.sum(octet_length("text"))).first()[0] or 1
    count = math.ceil(total_bytes / config.block_bytes)
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(count)) == n).distinct()
        for n in range(count)
    ]


def _broadcast_seed_index(block: DataFrame, config: TilingConfig) -> Broadcast:
    items = block.collect()
    index = SeedIndex(
        [item.item_id for item in items], [item.text for item in items], config
    )
    return block.sparkSession.sparkContext.broadcast(index)


def _matches_column(docs: DataFrame, index: Broadcast) -> Column:
    return map_texts(
        docs.sparkSession, lambda texts: index.value.matches(texts), _MATCHES
    )


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else 0


class _TokenBatch:
    """The concatenated tokens of a batch of texts, stored as 64-bit hashes with their character offsets."""

    def __init__(self, texts: list[str]):
        self._characters = CodePointBatch(texts)
        normalized = character_table(_normalize_character, np.uint32).take(
            self._characters.points
        )
        self._starts, self._ends = find_runs(normalized != 0)
        self.hashes = RollingHash(normalized).between(self._starts, self._ends)
        self.offsets = np.searchsorted(self._starts, self._characters.offsets)

    def seeds(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and start position of every n-gram of ``length`` tokens within a text."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
        )
        return (
            RollingHash(self.hashes).windows(length)[starts],
            offsets_to_segment_ids(self.offsets)[starts],
            starts,
        )

    def span(self, text_idx: int, start: int, num_tokens: int) -> tuple[int, int]:
        start = self.offsets[text_idx] + start
        char_offset = self._characters.offsets[text_idx]
        return int(self._starts[start] - char_offset), int(
            self._ends[start + num_tokens - 1] - char_offset
        )


class SeedIndex:
    """An inverted index from seed n-grams to their positions in one block of benchmark items."""

    def __init__(
        self, item_ids: list[int | None], texts: list[str], config: TilingConfig
    ):
        tokens = _TokenBatch(texts)
        self._item_ids = item_ids
        self._tiling = config
        self._tokens = tokens.hashes
        self._offsets = tokens.offsets
        hashes, _, starts = tokens.seeds(config.min_tile)
        order = np.argsort(hashes)
        self._seeds = hashes[order]
        self._places = starts[order]
        # Most corpus n-grams are not seeds; a single-hash Bloom filter rejects nearly all of those in one lookup.
        self._sieve = np.zeros(
            1 << (_FILTER_SLOTS_PER_SEED * len(hashes)).bit_length(), bool
        )
        self._sieve[self._slots(hashes)] = True

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        """For each text, return the id, coverage and tile spans of every matching benchmark item."""
        tokens = _TokenBatch(texts)
        results = [[] for _ in texts]
        for text_idx, item_idx in self._candidates(tokens):
            item_tokens = self._tokens[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ]
            text_tokens = tokens.hashes[
                tokens.offsets[text_idx] : tokens.offsets[text_idx + 1]
            ]
            tiles = greedy_tiles(item_tokens, text_tokens, self._tiling.min_tile)
            covered = sum(tile.length for tile in tiles)
            if self._tiling.is_enough(covered, len(item_tokens)):
                spans = sorted(
                    tokens.span(text_idx, tile.text_start, tile.length)
                    for tile in tiles
                )
                results[text_idx].append(
                    (self._item_ids[item_idx], covered / len(item_tokens), spans)
                )
        return results

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._sieve) - 1

    def _candidates(self, tokens: _TokenBatch) -> Iterator[tuple[int, int]]:
        """Yield (text, item) index pairs whose seed coverage, an upper bound on tile coverage, meets the thresholds."""
        hashes, text_indices, _ = tokens.seeds(self._tiling.min_tile)
        hits = np.flatnonzero(self._sieve[self._slots(hashes)])
        hits = hits[find_in_sorted(self._seeds, hashes[hits]) >= 0]
        hit_texts, first_hits = np.unique(text_indices[hits], return_index=True)
        for text_idx, text_hashes in zip(
            hit_texts.tolist(), np.split(hashes[hits], first_hits[1:])
        ):
            shared = np.unique(text_hashes)
            low = np.searchsorted(self._seeds, shared)
            high = np.searchsorted(self._seeds, shared, side="right")
            starts = np.sort(self._places[concat_ranges(low, high - low)])
            newly_covered = np.minimum(
                np.diff(starts, append=len(self._tokens)), self._tiling.min_tile
            )
            items, inverse = np.unique(
                np.searchsorted(self._offsets, starts, side="right") - 1,
                return_inverse=True,
            )
            max_covered = np.bincount(inverse, newly_covered)
            lengths = self._offsets[items + 1] - self._offsets[items]
            for item_idx in items[
                self._tiling.is_enough(max_covered, lengths)
            ].tolist():
                yield text_idx, item_idx
