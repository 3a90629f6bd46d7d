"""License detection by the Dice coefficient over word bigrams, using only built-in DataFrame functions.

A notice is a small part of a document, so every sentence, line and paragraph is compared, as well as the full text.
It may also span paragraphs or be part of a sentence, so each template is also compared with sliding windows of the
same word count. Length and prefix filters prune candidates without false negatives: a coefficient of ``t`` requires
set sizes within a factor of ``t / (2 - t)``, and enough shared bigrams to include one of the template's longest.
Only matching passages are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from matchflow.llm.frames import (
    content_key,
    materialize,
    temp_column_name,
    with_struct_fields,
)
from matchflow.llm.license_templates import build_template_table
from matchflow.operators.skew import fits_broadcast

# Sentence, line and paragraph delimiters. A line containing only comment markers counts as blank.
_BREAK_PATTERNS = (r"[.!?]\s|\n", r"\n", r"\n[^\p{L}\p{N}\n]*+\n")
_SPELLING_REPLACEMENTS = {"licence": "license", "&": " and "}
_COPYRIGHT_LINE = (
    r"\A[^\p{L}\p{N}]*+(?:[^\n]{0,40}license\W*\n)?\W*+copyright [^\n]*+\n"
)
_EPSILON = 1e-9
_MAX_PREFILTER_PROBES = 20_000
# Sentinel token that cannot occur in lowercased text.
_BREAK_MARKER = "X"
_BUCKET_WORDS = 256


def find_licenses(
    docs: DataFrame, templates: DataFrame | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with the best ``dice`` and its lowercased ``passage``.

    ``templates`` has ``license`` and ``text`` columns and defaults to the built-in templates. Case, punctuation,
    comment markers and a leading copyright line are ignored. If two matches overlap by at least half of the longer
    one's words, only the higher-scoring one is kept; ties are broken by longest match, then by license name.
    Window matches are reported as space-separated words without punctuation.

    Null, empty and single-word documents and templates never match. Long texts are not truncated. Rows with the same
    id, including null, are grouped together. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("the coefficient lies above 0 and at most at 1")
    probes = _select_probe_bigrams(
        build_template_table(docs.sparkSession) if templates is None else templates,
        min_dice,
    )

    candidate_docs = docs.select("doc_id", _fold(col("text")).alias("text")).filter(
        _may_contain_probe(probes)
    )
    texts = candidate_docs.withColumns(
        {"text_key": xxhash64("text"), "words": _split_words(col("text"))}
    )
    index = broadcast(probes) if fits_broadcast(probes) else probes
    max_length = probes.select(F.max("length")).first()[0] or 0
    matches = _find_passage_matches(texts, index, min_dice).unionByName(
        _find_window_matches(texts, index, max_length, min_dice)
    )
    return _select_best_matches(
        _suppress_overlapping_matches(matches), ["doc_id", "license"], "passage"
    )


def mark_licenses(
    docs: DataFrame, templates: DataFrame | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Add the sorted ``licenses`` from :func:`find_licenses`, plus the best-matching ``license`` and its ``dice``.

    With no match, the list is empty and the other two columns are null. Ties are broken by license name. All rows and
    their other columns are preserved, and each row is matched on its own text, even if its id is null or duplicated.
    """
    join_key = temp_column_name("key")
    summary_col = temp_column_name("summary")
    matches = find_licenses(
        docs.select(content_key().alias("doc_id"), "text"), templates, min_dice
    )
    aggregates = struct(
        min_by("license", struct(-col("dice"), "license")).alias("license"),
        F.max("dice").alias("dice"),
        sort_array(collect_list("license")).alias("licenses"),
    )
    summaries = matches.groupBy(col("doc_id").alias(join_key)).agg(
        aggregates.alias(summary_col)
    )
    joined = with_struct_fields(
        docs.withColumn(join_key, content_key()).join(summaries, join_key, "left"),
        col(summary_col),
    )
    return joined.withColumn("licenses", coalesce("licenses", array())).drop(
        join_key, summary_col
    )


def _find_passage_matches(
    texts: DataFrame, index: DataFrame, min_dice: float
) -> DataFrame:
    """Return matching sentences, lines, paragraphs and full texts, with ``start`` and ``end`` word offsets."""
    full_text = struct(col("text").alias("passage"), F.size("words").alias("end"))
    segments = concat(
        *(_split_passages(pattern) for pattern in _BREAK_PATTERNS), array(full_text)
    )
    passages = _with_bigrams(texts.select("doc_id", "text_key", inline(segments)))
    spans = passages.withColumn("start", col("end") - F.size("words"))
    candidates = spans.withColumn("probe", explode_outer("bigrams")).join(
        index, "probe"
    )
    size_ok = F.size("bigrams").between(col("fewest"), col("most"))
    scored = candidates.withColumns(
        {
            "dice": when(size_ok, _dice_coefficient(col("bigrams"))),
            "is_window": lit(False),
        }
    )
    matches = scored.filter(col("dice") >= min_dice)
    return matches.select(
        "doc_id", "text_key", "license", "dice", "start", "end", "is_window", "passage"
    ).distinct()


def _split_passages(pattern: str) -> Column:
    """Split ``text`` on ``pattern`` into structs of each ``passage`` and its ``end`` word offset."""
    marked_text = concat(
        regexp_replace("text", pattern, f" {_BREAK_MARKER} "), lit(f" {_BREAK_MARKER}")
    )
    positions = array_compact(
        transform(
            _split_words(marked_text), lambda word, i: when(word == _BREAK_MARKER, i)
        )
    )
    end_offsets = transform(
        positions, lambda position, marker_index: position - marker_index
    )
    return arrays_zip(split("text", pattern), end_offsets).cast(
        "array<struct<passage: string, end: int>>"
    )


def _find_window_matches(
    texts: DataFrame, index: DataFrame, max_length: int, min_dice: float
) -> DataFrame:
    """Return matching sliding windows of each template's ``length``. A window is scored once, at its first probe."""
    pos = col("at")
    length = col("length")
    shift = col("shift")
    exploded = texts.select(
        "doc_id",
        "text_key",
        "words",
        posexplode_outer(_map_adjacent_pairs("words", xxhash64)),
    )
    exploded = exploded.toDF("doc_id", "text_key", "words", "at", "probe")
    # Slice out the surrounding words before the join to avoid copying a long text for every probe hit.
    slice_start = greatest(pos - max_length + 2, lit(0))
    context_start = greatest(pos - length + 2, lit(0))
    hits = exploded.withColumn(
        "words", F.slice("words", slice_start + 1, 2 * max_length)
    ).join(index, "probe")
    contexts = hits.withColumn(
        "words",
        F.slice("words", context_start - slice_start + 1, pos - context_start + length),
    )
    contexts = contexts.withColumn("pairs", _map_adjacent_pairs("words", xxhash64))

    def shift_after_probe(bigram: Column, i: Column) -> Column:
        return when(array_contains("template_probes", bigram), i + 1)

    def score_window(shift: Column) -> Column:
        bigrams = array_distinct(F.slice("pairs", shift + 1, length - 1))
        return struct(shift.alias("shift"), _dice_coefficient(bigrams).alias("dice"))

    min_shift = coalesce(
        array_max(
            transform(F.slice("pairs", 1, pos - context_start), shift_after_probe)
        ),
        lit(0),
    )
    max_shift = least(pos - context_start, F.size("words") - length)
    has_min_overlap = F.size(array_intersect("pairs", "template_bigrams")) >= col(
        "fewest"
    )
    windows = transform(
        when(
            has_min_overlap & (min_shift <= max_shift), sequence(min_shift, max_shift)
        ),
        score_window,
    )
    return contexts.select(
        "*", inline(F.filter(windows, lambda window: window.dice >= min_dice))
    ).select(
        "doc_id",
        "text_key",
        "license",
        "dice",
        (context_start + shift).alias("start"),
        (context_start + shift + length).alias("end"),
        lit(True).alias("is_window"),
        array_join(F.slice("words", shift + 1, length), " ").alias("passage"),
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that largely overlap a better one, so that similar licenses are not reported for the same span.

    A suppressing match always covers the other's midpoint, so each match is compared only within its midpoint's bucket.
    """
    start, end = col("start"), col("end")
    buckets = sequence(floor(start / _BUCKET_WORDS), floor(end / _BUCKET_WORDS))
    is_midpoint_bucket = col("stretch") == floor((start + end) / (2 * _BUCKET_WORDS))
    rank = struct(-col("dice"), start - end, "license", "is_window", "start")
    passage = when(is_midpoint_bucket, col("passage"))
    entry = struct(
        start, end, rank.alias("rank"), "license", "dice", passage.alias("passage")
    )
    bucketed = matches.withColumn("stretch", explode(buckets))
    grouped = bucketed.groupBy("doc_id", "text_key", "stretch").agg(
        collect_list(entry).alias("entries")
    )

    def suppresses(other: Column, match: Column) -> Column:
        overlap = least(other.end, match.end) - greatest(other.start, match.start)
        return (
            2 * overlap >= greatest(other.end - other.start, match.end - match.start)
        ) & (other.rank < match.rank)

    def should_keep(match: Column) -> Column:
        return match.passage.isNotNull() & ~exists(
            "entries", lambda other: suppresses(other, match)
        )

    unsuppressed = grouped.select("doc_id", inline(F.filter("entries", should_keep)))
    return unsuppressed.select("doc_id", "license", "dice", "passage")


def _dice_coefficient(bigrams: Column) -> Column:
    return (
        2
        * F.size(array_intersect(bigrams, "template_bigrams"))
        / (F.size(bigrams) + F.size("template_bigrams"))
    )


def _select_probe_bigrams(templates: DataFrame, min_dice: float) -> DataFrame:
    """Return each template's probe bigrams and match size bounds. Any match must contain at least one probe."""
    normalized = templates.filter("license IS NOT NULL").select(
        "license", _fold(col("text")).alias("passage")
    )
    size = F.size("bigrams")
    ratio = min_dice / (2 - min_dice)
    min_size = ceil(size * ratio - _EPSILON).cast("int")
    max_size = floor(size / ratio + _EPSILON)
    # Prefer the longest bigrams: long words are rare, so they produce few false candidates.
    by_length = _map_adjacent_pairs(
        "words",
        lambda *words: struct(F.length(concat(*words)), xxhash64(*words).alias("hash")),
    )
    longest_first = sort_array(by_length, asc=False)
    probes = F.slice(array_distinct(longest_first["hash"]), 1, size - min_size + 1)
    return materialize(
        _with_bigrams(normalized).select(
            explode(probes).alias("probe"),
            "license",
            F.size("words").alias("length"),
            probes.alias("template_probes"),
            col("bigrams").alias("template_bigrams"),
            min_size.alias("fewest"),
            max_size.alias("most"),
        )
    )


def _may_contain_probe(probes: DataFrame) -> Column:
    """Build a prefilter that rejects a ``text`` with no probe bigram before it is split into passages.

    The predicate is always true if there are more than ``_MAX_PREFILTER_PROBES`` distinct probes.
    """
    probe_hashes = [
        row.probe
        for row in probes.select("probe").distinct().take(_MAX_PREFILTER_PROBES + 1)
    ]
    if len(probe_hashes) > _MAX_PREFILTER_PROBES:
        return lit(True)

    def is_probe(*words: Column) -> Column:
        return xxhash64(*words).isin(probe_hashes)

    # Bind the words to a lambda argument so that the text is split only once.
    return exists(
        array(_split_words(col("text"))),
        lambda words: array_contains(_map_adjacent_pairs(words, is_probe), True),
    )


def _fold(text: Column) -> Column:
    text = lower(text)
    for variant, replacement in _SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(replacement))
    return text


def _split_words(text: Column) -> Column:
    return array_remove(split(text, r"[^\p{L}\p{N}]+"), "")


def _with_bigrams(passages: DataFrame) -> DataFrame:
    """Add the ``words`` of each ``passage`` and its distinct hashed ``bigrams``."""
    tokenized = passages.withColumn(
        "words", _split_words(regexp_replace("passage", _COPYRIGHT_LINE, ""))
    )
    return tokenized.withColumn(
        "bigrams", array_distinct(_map_adjacent_pairs("words", xxhash64))
    )


def _map_adjacent_pairs(
    words: Column | str, combine: Callable[[Column, Column], Column]
) -> Column:
    count = greatest(F.size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda left, right: combine(left, right),
    )


def _select_best_matches(
    matches: DataFrame, keys: list[str], tie_breaker: str
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc("dice"), tie_breaker)
    )
    return matches.withColumn("place", row_number).filter("place = 1").drop("place")
