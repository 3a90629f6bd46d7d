"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: a slot holds one bit per language, so ANDing an n-gram's slots gives a bitmask of the
languages whose filters contain it. Counting each bit over a text's masks gives the hit count per language, which is
then corrected for that filter's false positive rate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, lit

from matchflow.llm.arrays import CodePointBatch, character_table, count_bits, mix_hashes
from matchflow.llm.frames import materialize, uniform, with_struct_fields
from matchflow.llm.tasks import map_texts, prepare_workers, text_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_PROBE_COUNT = 2
_SLOTS_PER_NGRAM = 8
_WORD_SEPARATOR = ord(" ")
_NGRAM_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    ``slots`` has one row of bytes per Bloom slot, in which bit ``n`` belongs to ``languages[n]``.
    ``typical_scores[n]`` is the expected score of clean text in that language. It is near 1 for a small alphabet, and
    far lower for one with thousands of characters, where most n-grams are too rare to be in the filter.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    typical_scores: np.ndarray

    @classmethod
    def of(
        cls,
        ngrams: dict[str, np.ndarray],
        typical_scores: dict[str, float] | None = None,
    ) -> "LanguageFilters":
        """Build filters from each language's n-gram hashes. Missing typical scores default to 1."""
        num_slots = (
            1
            << (
                _SLOTS_PER_NGRAM * max(map(len, ngrams.values()), default=0) + 1024
            ).bit_length()
        )
        slots = np.zeros((num_slots, len(ngrams) // 8 + 1), np.uint8)
        for lang_index, hashes in enumerate(ngrams.values()):
            for slot_indices in _probe_slots(hashes, num_slots):
                slots[slot_indices, lang_index // 8] |= 1 << lang_index % 8
        return cls(
            tuple(ngrams),
            slots,
            np.array([(typical_scores or {}).get(lang, 1.0) for lang in ngrams]),
        )

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        set_bits = count_bits(self.slots, np.zeros(len(self.slots), np.int64), 1)[
            0, : len(self.languages)
        ]
        return (set_bits / len(self.slots)) ** _PROBE_COUNT

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores, ngram_counts = self._shares(texts)
        predictions = zip(
            scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist(), ngram_counts
        )
        return [
            (self.languages[index] if count else UNDETERMINED, score)
            for index, score, count in predictions
        ]

    def recognise(self, texts: list[str], min_score: float) -> list[bool]:
        """Return whether each text has letters and reaches ``min_score`` times the typical score in some language."""
        scores, ngram_counts = self._shares(texts)
        return (
            (ngram_counts > 0) & (scores >= min_score * self.typical_scores).any(axis=1)
        ).tolist()

    def _shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the corrected hit rate per text and language, and the n-gram count per text."""
        hits = np.zeros((len(texts), len(self.languages)))
        ngram_counts = np.zeros(len(texts))
        for hashes, text_indices in _hash_ngrams(texts):
            masks = np.bitwise_and.reduce(
                [
                    self.slots.take(idx, 0)
                    for idx in _probe_slots(hashes, len(self.slots))
                ]
            )
            hits += count_bits(masks, text_indices, len(texts))[
                :, : len(self.languages)
            ]
            ngram_counts += np.diff(
                np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
        fp_rates = self.false_positive_rates
        return (
            np.clip(
                (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates)
                / (1 - fp_rates),
                0,
                1,
            ),
            ngram_counts,
        )


def train_language_filters(
    labelled_docs: DataFrame,
    sample_docs: int = 5_000,
    max_grams: int = 100_000,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Fit filters on ``text`` and ``lang``, using a deterministic sample of about ``sample_docs`` rows per language.

    An n-gram is added to a language's filter if its relative frequency in that language is at least ``1 / max_grams``,
    which bounds the model size, and at least ``min_ratio`` times its frequency in any other language, which filters out
    quotations and mislabelled rows. Rows with no label or no letters are ignored, and duplicate texts count once.
    A language's typical score is the fraction of its n-gram occurrences that its filter retains.
    """
    spark = labelled_docs.sparkSession
    prepare_workers(spark)
    labelled_docs = labelled_docs.filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different labels")
    if not doc_counts:
        return LanguageFilters.of({})

    is_sampled = (
        uniform("doc_id", "text") * _lookup_by_language(doc_counts) < sample_docs
    )
    sample = labelled_docs.filter(is_sampled).select("lang", "text").distinct()
    partial_counts = sample.mapInArrow(
        _count_ngrams, "lang string, gram long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = dict(counts.groupBy("lang").sum("count").collect())
    if not totals:
        return LanguageFilters.of({})

    freqs = counts.withColumn(
        "share", col("count") / _lookup_by_language(totals)
    ).filter(col("share") >= 1 / max_grams)
    ratio = col("share") / F.max("share").over(Window.partitionBy("gram"))
    selected_ngrams = freqs.withColumn("ratio", ratio).filter(col("ratio") >= min_ratio)
    ngram_table = selected_ngrams.select("lang", "gram", "count").toArrow()
    ngrams, typical_scores = {}, {}
    for lang in (lang for lang in doc_counts if lang in totals):
        lang_table = ngram_table.filter(pc.field("lang") == lang)
        ngrams[lang], occurrences = (
            lang_table["gram"].to_numpy().view(np.uint64),
            lang_table["count"].to_numpy(),
        )
        if doc_counts[lang] > sample_docs or totals[lang] > max_grams:
            # Use a leave-one-out estimate, since unseen texts do not contribute to the counts that select n-grams.
            occurrences = occurrences[(occurrences - 1) / totals[lang] >= 1 / max_grams]
        typical_scores[lang] = occurrences.sum() / totals[lang]
    return LanguageFilters.of(ngrams, typical_scores)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, scoring each full text independently and without a shuffle.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the filters have no languages.
    Ties are broken by the most labelled rows, then by language name. All rows are returned, including duplicates.
    """
    return with_struct_fields(docs, _prediction_column(docs.sparkSession, filters))


def filter_identified_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Drop texts that are ``und`` or score below the threshold in every trained language.

    ``min_score`` is a fraction of each language's typical score, so it is equally strict for large and small alphabets.
    If the filters have no languages, or a language has a typical score of 0, there is no basis for rejecting a text by
    score and only texts with no letters are dropped.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    filters_bc = docs.sparkSession.sparkContext.broadcast(filters)
    return docs.filter(
        map_texts(
            docs.sparkSession,
            lambda texts: filters_bc.value.recognise(texts, min_score),
            "boolean",
        )
    )


def _prediction_column(spark: SparkSession, filters: LanguageFilters) -> Column:
    filters_bc = spark.sparkContext.broadcast(filters)
    return map_texts(
        spark,
        lambda texts: filters_bc.value.identify(texts),
        "lang_pred string, score double",
    )


def _lookup_by_language(counts_by_lang: dict[str, int]) -> Column:
    return create_map(
        *(lit(item) for entry in counts_by_lang.items() for item in entry)
    )[col("lang")]


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _WORD_SEPARATOR


def _hash_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and text indices for each n-gram length from 2. Runs of non-letters collapse to one separator."""
    batch = CodePointBatch([f" {text}" for text in texts])
    code_points = character_table(_normalize_character, np.uint32).take(batch.points)
    keep_mask = code_points != _WORD_SEPARATOR
    keep_mask[1:] |= code_points[:-1] != _WORD_SEPARATOR
    keep_mask[batch.offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    code_points = code_points[positions].astype(np.uint64)
    text_indices = batch.texts_of(positions)
    hashes = code_points
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = hashes[:-1] * _NGRAM_HASH_BASE + code_points[offset:]
        within_text = text_indices[:-offset] == text_indices[offset:]
        yield mix_hashes(hashes[within_text]), text_indices[offset:][within_text]


def _probe_slots(hashes: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    """Yield the slot indices of the hashes for each probe. ``num_slots`` must be a power of two."""
    for probe in range(_PROBE_COUNT):
        yield (hashes >> probe * (64 // _PROBE_COUNT) & num_slots - 1).view(np.int64)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            chunks = text_chunks(batch["text"].filter(pc.equal(batch["lang"], lang)))
            partials = [
                np.unique(hashes, return_counts=True)
                for texts in chunks
                for hashes, _ in _hash_ngrams(texts)
            ]
            hashes, counts = map(np.concatenate, zip(*partials))
            ngrams, inverse_indices = np.unique(
                hashes.view(np.int64), return_inverse=True
            )
            totals = np.bincount(inverse_indices, counts).astype(np.int64)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": totals}
            )
