"""Exact substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so shards are partitioned by content. Each window
of words has an *anchor* (a minimizer), the smallest hash among its shorter word n-grams, and identical windows have
identical anchors. Consecutive windows with the same anchor form a *passage*, which is routed to the anchor's shard if
another document shares that anchor. Hashes are only used for routing; the index compares the actual words, so the
result is exact.

Skewed anchors are salted across several shards. Windows that remain unmatched there go through a second pass, with
each window as its own anchor. Such an anchor has very few distinct texts, so the earliest occurrence of each can be
replicated to every salt, and the second pass resolves all remaining windows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from matchflow.llm.arrays import (
    CodePointBatch,
    RollingHash,
    find_in_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
)
from matchflow.llm.fm_index import FMIndex
from matchflow.llm.frames import materialize, temp_column_name, with_struct_fields
from matchflow.llm.tasks import map_shards, map_texts, text_chunks

# Longer runs of the same anchor, as in highly repetitive text, are split to keep the lockstep search short.
_PASSAGE_WINDOWS = 64
# ``version`` is the hash of the full text and distinguishes different texts with the same id.
_PASSAGE_SCHEMA = (
    "doc_id long, version long, start long, text string, anchor long, salts long"
)
_REPEAT_SPAN_SCHEMA = (
    "doc_id long, version long, start long, end long, unmatched string"
)
_REMOVAL_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    crowd: int = 256,
    shard_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``n_removed``, ``removed``
    (word index ranges, end exclusive) and ``kept_text`` (the remaining words, joined by single spaces).
    Anchors with more than ``crowd`` passages are salted; neither ``crowd`` nor ``shard_bytes`` affects the result.

    Null and empty texts have no words. Repeats within a document or across rows with the same id are kept, and all such
    rows are returned. Rows with a null id are excluded from matching and keep all their words.
    Long texts are not truncated, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    key_exprs = [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]
    texts = docs.filter("doc_id IS NOT NULL").select(
        *key_exprs, lit(0).cast("long").alias("start"), "text"
    )

    passages = _find_shared_passages(texts, window, max(window // 3, 1), crowd)
    first_pass_df = materialize(
        _find_repeated_spans(passages, col("salts") > 1, window, shard_bytes)
    )
    unmatched_df = first_pass_df.filter("unmatched IS NOT NULL").select(
        "doc_id", "version", "start", col("unmatched").alias("text")
    )
    repeats = first_pass_df.filter("unmatched IS NULL")
    if not unmatched_df.isEmpty():
        windows = _replicate_earliest_across_salts(
            materialize(_find_shared_passages(unmatched_df, window, window, crowd))
        )
        repeats = repeats.union(
            materialize(_find_repeated_spans(windows, lit(False), window, shard_bytes))
        )

    # Precompute the join keys as columns; otherwise the join's sort would rehash both texts on every comparison.
    join_keys = [temp_column_name("id"), temp_column_name("version")]
    spans_col = temp_column_name("repeats")
    spans_df = (
        repeats.groupBy("doc_id", "version")
        .agg(collect_set(array("start", "end")))
        .toDF(*join_keys, spans_col)
    )
    joined_df = docs.withColumns(dict(zip(join_keys, key_exprs))).join(
        spans_df, join_keys, "left"
    )
    return with_struct_fields(
        joined_df, arrow_udf(_remove_spans, _REMOVAL_SCHEMA)("text", spans_col)
    ).drop(*join_keys, spans_col)


def _find_shared_passages(
    segments: DataFrame, window: int, anchor_words: int, crowd: int
) -> DataFrame:
    """Return passages whose anchor occurs in multiple documents, each with a ``salt`` in ``[0, salts)``."""
    # The square root keeps both the passages per salt and the salts per window sublinear in the corpus size.
    num_salts = ceil(count("*") / greatest(lit(crowd), sqrt(count("*"))))
    anchors_expr = map_texts(
        segments.sparkSession,
        partial(_list_anchors, window, anchor_words),
        "array<long>",
    )
    anchors = materialize(
        segments.select("doc_id", "start", anchors_expr.alias("anchors"))
    ).select("doc_id", "start", explode("anchors").alias("anchor"))
    # Materializing makes the shared anchors a plain join input, which lets Spark split a hot key's skewed partition.
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(
            num_salts.cast("long").alias("salts"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    segment_anchors = (
        anchors.join(shared_anchors, "anchor")
        .groupBy("doc_id", "start")
        .agg(collect_set(struct("anchor", "salts")).alias("wanted"))
    )
    passages = segments.join(segment_anchors, ["doc_id", "start"]).mapInArrow(
        partial(_extract_passages, window, anchor_words), _PASSAGE_SCHEMA
    )
    return passages.withColumn("salt", pmod(xxhash64("doc_id", "start"), col("salts")))


def _replicate_earliest_across_salts(passages: DataFrame) -> DataFrame:
    """Replicate the earliest passage of each distinct text to all salts of its anchor, so salting loses no matches."""
    earliest = F.min(struct("doc_id", "version", "start")).alias("earliest")
    earliest_df = (
        passages.filter("salts > 1").groupBy("text", "anchor", "salts").agg(earliest)
    )
    replicas = earliest_df.selectExpr(
        "earliest.*",
        "text",
        "anchor",
        "salts",
        "explode(sequence(0L, salts - 1)) AS salt",
    )
    return passages.unionByName(replicas)


def _find_repeated_spans(
    passages: DataFrame, is_partial: Column, window: int, shard_bytes: int
) -> DataFrame:
    """Return the repeated spans of ``passages``, plus the ``unmatched`` text of those flagged by ``is_partial``."""
    shard_key = xxhash64("anchor", "salt").alias("route")
    keyed_df = passages.select(
        "doc_id", "version", "start", "text", shard_key, is_partial.alias("is_partial")
    )
    return map_shards(
        keyed_df,
        "route",
        partial(_search_shard, window),
        _REPEAT_SPAN_SCHEMA,
        shard_bytes,
    )


class _PassageBatch:
    """The passages in a batch of texts, each with its text index, anchor, first word index and character range."""

    def __init__(self, texts: list[str], window: int, anchor_words: int):
        characters = CodePointBatch(texts)
        code_points = characters.points
        starts, ends = find_runs(
            (code_points != ord(" "))
            & ((code_points < ord("\t")) | (code_points > ord("\r")))
        )
        word_offsets = np.searchsorted(starts, characters.offsets)
        ngram_hashes = RollingHash(
            RollingHash(code_points).between(starts, ends)
        ).windows(anchor_words)

        window_counts = np.maximum(np.diff(word_offsets) - window + 1, 0)
        window_starts = concat_ranges(word_offsets[:-1], window_counts)
        text_indices = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[
            window_starts
        ].view(np.int64)
        is_run_start = (np.diff(anchors, prepend=0) != 0) | (
            np.diff(text_indices, prepend=-1) != 0
        )
        position_in_run = window_starts - np.maximum.accumulate(
            window_starts * is_run_start
        )
        first_windows = np.flatnonzero(position_in_run % _PASSAGE_WINDOWS == 0)
        last_words = (
            window_starts[first_windows]
            + np.diff(first_windows, append=len(window_starts))
            + window
            - 2
        )

        self.text_numbers = text_indices[first_windows]
        self.anchors = anchors[first_windows]
        self.first_words = (
            window_starts[first_windows] - word_offsets[self.text_numbers]
        )
        self.starts = (
            starts[window_starts[first_windows]] - characters.offsets[self.text_numbers]
        )
        self.ends = ends[last_words] - characters.offsets[self.text_numbers]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _list_anchors(window: int, anchor_words: int, texts: list[str]) -> list[np.ndarray]:
    passages = _PassageBatch(texts, window, anchor_words)
    return np.split(
        passages.anchors,
        np.searchsorted(passages.text_numbers, np.arange(1, len(texts))),
    )


def _extract_passages(
    window: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract from each text segment the passages whose anchor is listed in the ``wanted`` column."""
    for batch in batches:
        for texts in text_chunks(batch["text"]):
            segments = batch.slice(0, len(texts))
            batch = batch.slice(len(texts))
            shared_anchors = segments["wanted"].flatten().sort(by="anchor")
            passages = _PassageBatch(texts, window, anchor_words)
            anchor_indices = find_in_sorted(
                shared_anchors.field("anchor").to_numpy(), passages.anchors
            )
            selected = np.flatnonzero(anchor_indices >= 0)
            rows = passages.text_numbers[selected]
            slices = zip(
                rows.tolist(),
                passages.starts[selected].tolist(),
                passages.ends[selected].tolist(),
            )
            yield pa.record_batch(
                {
                    "doc_id": segments["doc_id"].take(rows),
                    "version": segments["version"].take(rows),
                    "start": segments["start"].to_numpy()[rows]
                    + passages.first_words[selected],
                    "text": pa.array(
                        [texts[row][start:end] for row, start, end in slices],
                        pa.string(),
                    ),
                    "anchor": passages.anchors[selected],
                    "salts": shared_anchors.field("salts").take(
                        anchor_indices[selected]
                    ),
                }
            )


def _search_shard(window: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return the shard's spans that match an earlier document for at least ``window`` words, plus unresolved spans."""
    match_lengths, offsets = _matching_statistics(shard)
    rows = offsets_to_segment_ids(offsets)
    is_window_start = np.arange(len(rows)) + window <= offsets[rows + 1]
    is_partial = shard["is_partial"].to_numpy(zero_copy_only=False)

    def build_spans(window_mask: np.ndarray, include_text: bool) -> pa.RecordBatch:
        """Merge each run of consecutive windows in ``window_mask`` into one word span."""
        positions = np.flatnonzero(window_mask)
        run_starts = np.flatnonzero(
            np.diff(positions + rows[positions], prepend=-2) != 1
        )
        span_rows = rows[positions[run_starts]]
        starts = positions[run_starts] - offsets[span_rows]
        ends = starts + np.diff(run_starts, append=len(positions)) + window - 1
        passages = shard.take(span_rows)
        texts = [None] * len(span_rows)
        if include_text:
            slices = zip(
                passages["text"].cast(pa.binary()).to_pylist(),
                starts.tolist(),
                ends.tolist(),
            )
            texts = [b" ".join(text.split()[start:end]) for text, start, end in slices]
        passage_starts = passages["start"].to_numpy()
        span_columns = {
            "start": passage_starts + starts,
            "end": passage_starts + ends,
            "unmatched": pa.array(texts, pa.string()),
        }
        return pa.record_batch(
            {
                "doc_id": passages["doc_id"],
                "version": passages["version"],
                **span_columns,
            }
        )

    is_repeated = match_lengths >= window
    is_unresolved = is_window_start & ~is_repeated & is_partial[rows]
    return pa.concat_batches(
        [build_spans(is_repeated, False), build_spans(is_unresolved, True)]
    )


def _matching_statistics(shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest match in an earlier document starting at each word, and the passage offsets.

    Each distinct text is indexed once, under its earliest document. It is queried once for that document and once for
    all later documents, which share the result. An anchor's earliest document has nothing to match and is skipped.
    """
    encoded_texts = shard["text"].dictionary_encode()
    text_ids = encoded_texts.indices.to_numpy().astype(np.int64)
    words = pc.ascii_split_whitespace(encoded_texts.dictionary)
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    offsets = words.offsets.to_numpy()
    lengths = np.diff(offsets)

    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1]
    earliest_ranks = _minima(doc_ranks, text_ids)
    route_ids = np.unique(shard["route"].to_numpy(), return_inverse=True)[1]
    query_rows = np.flatnonzero(doc_ranks > _minima(doc_ranks, route_ids)[route_ids])
    is_later = doc_ranks > earliest_ranks[text_ids]
    query_keys, query_indices = np.unique(
        (2 * text_ids + is_later)[query_rows], return_inverse=True
    )
    query_text_ids, query_is_later = np.divmod(query_keys, 2)

    query_offsets = lengths_to_offsets(lengths[query_text_ids])
    query_results = FMIndex(symbols, offsets, earliest_ranks).matching_statistics(
        symbols[concat_ranges(offsets[query_text_ids], lengths[query_text_ids])],
        query_offsets,
        earliest_ranks[query_text_ids] + query_is_later,
    )
    row_offsets = lengths_to_offsets(lengths[text_ids])
    query_row_lengths = lengths[text_ids[query_rows]]
    match_lengths = np.zeros(row_offsets[-1], np.int64)
    row_results = query_results[
        concat_ranges(query_offsets[query_indices], query_row_lengths)
    ]
    match_lengths[concat_ranges(row_offsets[query_rows], query_row_lengths)] = (
        row_results
    )
    return match_lengths, row_offsets


def _minima(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    minima = np.full(group_ids.max() + 1, values.max())
    np.minimum.at(minima, group_ids, values)
    return minima


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), repeats.to_pylist()
    ):
        words = (text or b"").split()
        kept_words = []
        removed_spans = []
        position = 0
        for start, end in sorted(spans or ()):
            kept_words += words[position:start]
            if removed_spans and start <= position:
                start = removed_spans.pop()[0]
            position = max(position, end)
            removed_spans.append((start, position))
        kept_words += words[position:]
        results.append(
            (
                len(words),
                len(words) - len(kept_words),
                removed_spans,
                b" ".join(kept_words).decode(errors="replace"),
            )
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(span_type),
        "kept_text": pa.string(),
    }
    return pa.array(results, pa.struct(fields))
